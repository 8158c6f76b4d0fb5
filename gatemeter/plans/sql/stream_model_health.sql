WITH spans AS (
    SELECT
        *, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5, 10])) AS span_start
    FROM ($logs)
    WHERE status IN ('success', 'error')
)
SELECT
    model,
    span_start,
    count(*) AS row_count,
    count(*) FILTER (status = 'error') AS error_count,
    error_count / row_count AS error_rate,
    avg(latency_ms) AS avg_latency_ms
FROM spans
GROUP BY model, span_start
HAVING error_count >= 2 AND 5 * error_count >= row_count
