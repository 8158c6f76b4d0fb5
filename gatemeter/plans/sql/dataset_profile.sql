SELECT
    count(*) AS total_records,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT model) AS unique_models,
    min(timestamp) AS first_timestamp,
    max(timestamp) AS last_timestamp,
    coalesce(sum(cost), 0) AS total_cost,
    avg(cost) AS avg_cost_per_request
FROM ($logs)
