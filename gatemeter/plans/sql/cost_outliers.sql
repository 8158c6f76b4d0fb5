SELECT
    request_id,
    model,
    cost / tokens * 1000 AS cost_per_1k_tokens,
    median(cost_per_1k_tokens) OVER (PARTITION BY model) AS model_median,
    CASE
        WHEN cost_per_1k_tokens > 5 * model_median THEN 'high'
        WHEN cost_per_1k_tokens < model_median / 5 THEN 'low'
    END AS direction
FROM ($logs)
WHERE isfinite(cost) AND tokens > 0
QUALIFY model_median > 0 AND direction IS NOT NULL
