WITH scores AS (
    SELECT
        query_category,
        model,
        quality_score_mean / nullif(cost_mean, 0) AS quality_per_dollar,
        avg(latency_ms_mean) OVER (PARTITION BY query_category)
            / nullif(latency_ms_mean, 0) AS speed_factor,
        quality_score_mean * speed_factor / nullif(cost_mean, 0) AS value_score
    FROM ($category_stats)
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY query_category ORDER BY value_score DESC NULLS LAST, model
    )::INT AS position
FROM scores
