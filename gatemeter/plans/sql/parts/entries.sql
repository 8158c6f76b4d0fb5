-- Every raw row with its base fields and whether it is valid.
SELECT
    entry_id,
    request_id,
    timezone('UTC', logged_at) AS logged_at,
    $iso_instant AS timestamp,
    data_user_id AS user_id,
    if(data_cost::VARCHAR LIKE '%nan', NULL, data_cost) AS cost,
    data_model AS model,
    data_user_agent AS user_agent,
    data_input_tokens AS input_tokens,
    data_output_tokens AS output_tokens,
    timestamp IS NOT NULL AND user_id IS NOT NULL AND cost IS NOT NULL AND model IS NOT NULL
        AND input_tokens IS NOT NULL AND output_tokens IS NOT NULL AS is_valid
FROM (SELECT *, data_timestamp AS time_text FROM raw_logs)
