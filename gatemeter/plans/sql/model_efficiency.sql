WITH stats AS (
    SELECT
        model,
        avg(cost) AS cost_mean,
        coalesce(sum(cost), 0) AS cost_sum,
        count(cost) AS cost_count,
        avg(quality_score) AS quality_score_mean,
        stddev_samp(quality_score) AS quality_score_std,
        avg(latency_ms) AS latency_ms_mean,
        stddev_samp(latency_ms) AS latency_ms_std,
        avg(tokens) AS total_tokens_mean
    FROM ($scored)
    GROUP BY model
), scores AS (
    SELECT
        *,
        quality_score_mean / nullif(cost_mean, 0) AS quality_per_dollar,
        avg(latency_ms_mean) OVER () / nullif(latency_ms_mean, 0) AS speed_factor,
        quality_score_mean * speed_factor / nullif(cost_mean, 0) AS value_score
    FROM stats
)
SELECT *, row_number() OVER (ORDER BY value_score DESC NULLS LAST, model)::INT AS position
FROM scores
