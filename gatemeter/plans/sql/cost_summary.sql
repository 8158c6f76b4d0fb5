SELECT
    coalesce(sum(cost), 0) AS total_cost,
    avg(cost) AS avg_cost_per_request,
    median(cost) AS median_cost_per_request,
    stddev_samp(cost) AS cost_std,
    coalesce(sum(tokens), 0)::BIGINT AS total_tokens,
    avg(tokens) AS avg_tokens_per_request
FROM ($logs)
