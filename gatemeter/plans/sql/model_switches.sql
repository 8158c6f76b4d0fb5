WITH steps AS (
    SELECT
        user_id,
        lag(model) OVER requests AS from_model,
        model AS to_model,
        lag(status) OVER requests AS earlier_status
    FROM request_logs
    WINDOW requests AS (PARTITION BY user_id ORDER BY timestamp, request_id)
)
SELECT
    from_model,
    to_model,
    count(*) AS switch_count,
    count(DISTINCT user_id) AS user_count,
    count(*) FILTER (earlier_status = 'error') AS after_error_count,
    switch_count / sum(switch_count) OVER (PARTITION BY from_model) AS share_of_departures
FROM steps
WHERE from_model <> to_model
GROUP BY from_model, to_model
