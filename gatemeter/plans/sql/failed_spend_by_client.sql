SELECT
    coalesce(nullif(lower(trim(split_part(user_agent, '/', 1), ' ')), ''), 'unknown') AS client,
    model,
    count(*) AS row_count,
    count(*) FILTER (status = 'error') AS error_count,
    error_count / nullif(count(*) FILTER (status IN ('success', 'error')), 0) AS error_rate,
    coalesce(sum(cost), 0) AS total_cost,
    coalesce(sum(cost) FILTER (status = 'error'), 0) AS failed_cost
FROM ($logs)
GROUP BY client, model
