-- Each model's statistics in each category.
SELECT
    query_category,
    model,
    avg(cost) AS cost_mean,
    coalesce(sum(cost), 0) AS cost_sum,
    count(cost) AS cost_count,
    avg(quality_score) AS quality_score_mean,
    avg(latency_ms) AS latency_ms_mean
FROM ($scored)
WHERE query_category IS NOT NULL
GROUP BY ALL
