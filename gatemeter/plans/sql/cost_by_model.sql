SELECT
    model,
    coalesce(sum(cost), 0) AS total_cost,
    avg(cost) AS avg_cost,
    count(cost) AS request_count,
    row_number() OVER (ORDER BY round(total_cost, 8) DESC, model)::INT AS position
FROM ($logs)
GROUP BY model
