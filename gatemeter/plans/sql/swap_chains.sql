WITH RECURSIVE best AS ($best_swaps), walks AS (
    SELECT category, x, y, 1 AS hops FROM best
    UNION ALL
    SELECT walks.category, walks.x, best.y, hops + 1
    FROM walks JOIN best ON walks.category = best.category AND walks.y.model = best.current_model
)
SELECT
    category,
    x.model AS start_model,
    y.model AS final_model,
    hops,
    y.quality - x.quality AS quality_impact,
    (x.cost - y.cost) * x.billed AS potential_savings
FROM walks
QUALIFY hops = max(hops) OVER (PARTITION BY category, start_model)
