WITH linked AS (
    SELECT
        *,
        row_number() OVER tries AS nth,
        lag(status) OVER tries = 'error'
            AND lag(timestamp) OVER tries >= timestamp - INTERVAL 300 SECOND AS is_retry
    FROM ($logs)
    WHERE query_text IS NOT NULL
    WINDOW tries AS (PARTITION BY user_id, query_text ORDER BY timestamp, request_id)
), chained AS (
    SELECT *, count(*) FILTER (is_retry IS NOT true) OVER (
        PARTITION BY user_id, query_text ORDER BY nth
    ) AS chain
    FROM linked
)
SELECT
    first(request_id ORDER BY nth) AS first_request_id,
    last(request_id ORDER BY nth) AS last_request_id,
    user_id,
    count(*) AS attempts,
    count(DISTINCT model) AS model_count,
    coalesce(sum(cost), 0) AS total_cost,
    last(status ORDER BY nth) IS NOT DISTINCT FROM 'success' AS recovered
FROM chained
GROUP BY user_id, query_text, chain
HAVING attempts > 1
