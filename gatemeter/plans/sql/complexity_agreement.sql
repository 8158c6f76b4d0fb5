WITH cells AS (
    SELECT
        coalesce($category_level, 'none') AS category_level,
        complexity AS token_level,
        count(*) AS request_count,
        coalesce(sum(cost), 0) AS total_cost
    FROM ($logs)
    GROUP BY ALL
)
SELECT
    *,
    request_count / sum(request_count) OVER (PARTITION BY category_level) AS share_of_category_level
FROM cells
