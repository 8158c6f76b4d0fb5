WITH answered AS (
    SELECT
        model,
        cost,
        timestamp - INTERVAL 24 HOUR <= lag(timestamp) OVER (
            PARTITION BY model, query_text ORDER BY timestamp, request_id
        ) AS is_hit
    FROM ($logs)
    WHERE status = 'success' AND query_text IS NOT NULL
)
SELECT
    model,
    count(*) AS request_count,
    count(*) FILTER (is_hit) AS hit_count,
    coalesce(sum(cost), 0) AS total_cost,
    coalesce(sum(cost) FILTER (is_hit), 0) AS cache_savings
FROM answered
GROUP BY model
