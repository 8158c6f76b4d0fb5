WITH spans AS (
    SELECT user_id, timestamp, sum(tokens) OVER span AS tokens, count(*) OVER span AS requests
    FROM ($logs)
    WINDOW span AS (PARTITION BY user_id ORDER BY epoch_us(timestamp) RANGE 59_999_999 PRECEDING)
)
SELECT
    user_id,
    max(tokens)::BIGINT AS peak_tokens,
    first(timestamp ORDER BY tokens DESC, timestamp) AS peak_tokens_at,
    max(requests) AS peak_requests
FROM spans
GROUP BY user_id
