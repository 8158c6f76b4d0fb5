SELECT
    date_trunc('hour', timestamp) AS hour_start,
    model,
    count(*) AS row_count,
    sum(tokens)::BIGINT AS total_tokens,
    coalesce(sum(cost), 0) AS total_cost,
    avg(cost) AS avg_cost
FROM ($logs)
GROUP BY ALL
