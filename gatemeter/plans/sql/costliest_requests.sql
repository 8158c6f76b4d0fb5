SELECT
    query_category,
    row_number() OVER (PARTITION BY query_category ORDER BY cost DESC, request_id)::INT AS position,
    request_id,
    user_id,
    model,
    cost,
    tokens AS total_tokens,
    left(query_text, 50) AS prompt_start
FROM ($logs)
WHERE query_category IS NOT NULL AND cost IS NOT NULL
QUALIFY position <= 10
