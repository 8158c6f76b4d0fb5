SELECT
    user_id,
    count(*) AS affected_requests,
    sum(cost) AS current_cost,
    sum(y.cost) AS projected_cost,
    current_cost - projected_cost AS savings
FROM ($scored) JOIN ($best_swaps) ON query_category = category AND model = current_model
WHERE cost IS NOT NULL
GROUP BY user_id
