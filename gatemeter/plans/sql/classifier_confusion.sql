WITH cells AS (
    SELECT query_category, $keyword_category AS predicted_category, count(*) AS prompt_count
    FROM (SELECT *, $lowered AS lowered FROM prompt_pool)
    WHERE query_category IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    prompt_count / sum(prompt_count) OVER (PARTITION BY query_category) AS share_of_label,
    prompt_count / sum(prompt_count) OVER (PARTITION BY predicted_category) AS share_of_predicted
FROM cells
