SELECT
    row_number() OVER (
        ORDER BY potential_savings DESC, category, current_model, recommended_model
    )::INT AS position,
    category, current_model, recommended_model,
    cost_reduction_pct, quality_impact, affected_requests, potential_savings
FROM ($swaps)
QUALIFY position <= 5
