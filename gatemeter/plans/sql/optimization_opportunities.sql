SELECT
    category,
    current_model,
    recommended_model,
    x.cost AS current_cost,
    y.cost AS recommended_cost,
    cost_reduction_pct,
    x.quality AS current_quality,
    y.quality AS recommended_quality,
    quality_impact,
    affected_requests,
    x.cost_sum - y.cost * affected_requests AS potential_savings
FROM ($swaps)
