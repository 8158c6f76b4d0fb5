SELECT
    query_category,
    count(*) AS prompt_count,
    row_number() OVER (ORDER BY prompt_count DESC, query_category)::INT AS position
FROM prompt_pool
WHERE query_category IS NOT NULL
GROUP BY query_category
