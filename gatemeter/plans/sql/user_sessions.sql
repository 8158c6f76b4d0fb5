WITH pauses AS (
    SELECT *, timestamp - INTERVAL 30 MINUTE > lag(timestamp) OVER (
        PARTITION BY user_id ORDER BY timestamp
    ) AS after_pause
    FROM ($logs)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY timestamp) AS nth
    FROM pauses
)
SELECT
    user_id,
    min(timestamp) AS session_start,
    max(timestamp) AS session_end,
    count(*) AS row_count,
    count(DISTINCT model) AS model_count,
    sum(tokens)::BIGINT AS total_tokens,
    coalesce(sum(cost), 0) AS total_cost
FROM numbered
GROUP BY user_id, nth
