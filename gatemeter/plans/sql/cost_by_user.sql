SELECT
    user_id,
    coalesce(sum(cost), 0) AS total_cost,
    avg(cost) AS avg_cost,
    count(cost) AS request_count
FROM ($logs)
GROUP BY user_id
