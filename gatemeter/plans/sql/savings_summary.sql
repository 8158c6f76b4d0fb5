SELECT
    opportunity_count,
    total_savings,
    best_swap_savings,
    total_cost,
    total_savings / nullif(total_cost, 0) * 100 AS savings_rate_pct
FROM (
    SELECT
        count(*) AS opportunity_count,
        coalesce(sum(potential_savings), 0) AS total_savings,
        (SELECT coalesce(sum(potential_savings), 0) FROM ($best_swaps)) AS best_swap_savings,
        (SELECT coalesce(sum(cost), 0) FROM ($logs)) AS total_cost
    FROM ($swaps)
)
