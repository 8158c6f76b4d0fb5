SELECT
    model,
    count(*) AS row_count,
    if(count(DISTINCT tokens) > 1, regr_intercept(latency_ms, tokens), NULL) AS base_ms,
    if(count(DISTINCT tokens) > 1, regr_slope(latency_ms, tokens), NULL) AS ms_per_token,
    if(
        count(DISTINCT tokens) > 1 AND count(DISTINCT latency_ms) > 1,
        corr(latency_ms, tokens) ** 2,
        NULL
    ) AS r_squared
FROM ($logs)
WHERE status = 'success' AND latency_ms > 0
GROUP BY model
