SELECT
    request_id,
    tokens AS total_tokens,
    complexity,
    cost / nullif(tokens, 0) * 1000 AS cost_per_1k_tokens
FROM ($logs)
