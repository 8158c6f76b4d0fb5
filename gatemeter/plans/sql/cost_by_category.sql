SELECT
    query_category,
    coalesce(sum(cost), 0) AS total_cost,
    avg(cost) AS avg_cost,
    count(cost) AS request_count,
    row_number() OVER (ORDER BY round(total_cost, 8) DESC, query_category)::INT AS position
FROM ($logs)
WHERE query_category IS NOT NULL
GROUP BY query_category
