SELECT
    category,
    current_model,
    recommended_model,
    potential_savings,
    x.billed_tokens AS current_tokens,
    y.cost_sum / nullif(y.billed_tokens, 0) * 1000 AS recommended_cost_per_1k,
    x.cost_sum - current_tokens * recommended_cost_per_1k / 1000 AS adjusted_savings
FROM ($swaps)
