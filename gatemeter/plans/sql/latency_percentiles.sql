SELECT
    model,
    complexity,
    count(*) AS row_count,
    quantile_cont(latency_ms, 0.5) AS p50_ms,
    quantile_cont(latency_ms, 0.95) AS p95_ms,
    quantile_cont(latency_ms, 0.99) AS p99_ms
FROM ($logs)
WHERE status = 'success' AND latency_ms >= 0
GROUP BY ALL
