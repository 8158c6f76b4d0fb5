SELECT
    grouping(model, query_category, status)::INT AS rolled_up,
    model,
    query_category,
    status,
    count(*) AS row_count,
    count(DISTINCT user_id) AS user_count,
    coalesce(sum(cost), 0) AS total_cost,
    sum(tokens)::BIGINT AS total_tokens
FROM ($logs)
GROUP BY CUBE (model, query_category, status)
HAVING row_count > 0
