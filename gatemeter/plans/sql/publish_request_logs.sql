SELECT
    request_id, timestamp, user_id, cost, model, user_agent, input_tokens, output_tokens,
    query_text, response_text, query_category, latency_ms, status, quality_score,
    try_cast(tokens AS INT) AS total_tokens,
    cost / nullif(total_tokens, 0) * 1000 AS cost_per_1k_tokens
FROM ($logs)
WHERE cost IS NOT NULL
