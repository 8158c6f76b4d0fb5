WITH rewritten AS (
    SELECT *, regexp_replace(
        data_timestamp, '\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z', '\3-\2-\1 \4:00'
    ) AS time_text
    FROM raw_logs
)
SELECT DISTINCT
    entry_id,
    request_id,
    $iso_instant AS timestamp,
    data_user_id AS user_id,
    data_cost AS cost,
    data_model AS model,
    data_user_agent AS user_agent,
    data_input_tokens AS input_tokens,
    data_output_tokens AS output_tokens,
    time_text <> data_timestamp AS recovered
FROM rewritten
WHERE timestamp IS NOT NULL AND user_id IS NOT NULL AND cost::VARCHAR NOT LIKE '%nan'
    AND model IS NOT NULL AND input_tokens IS NOT NULL AND output_tokens IS NOT NULL
