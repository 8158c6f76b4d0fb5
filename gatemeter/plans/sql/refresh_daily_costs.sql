SELECT
    timestamp::DATE AS usage_date,
    model,
    count(*) AS request_count,
    sum(cost) AS total_cost,
    sum(input_tokens::BIGINT + output_tokens)::BIGINT AS total_tokens
FROM ($latest_entries)
GROUP BY ALL
