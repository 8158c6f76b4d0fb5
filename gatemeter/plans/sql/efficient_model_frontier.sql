WITH stats AS (
    SELECT query_category, model, cost_mean, quality_score_mean, latency_ms_mean
    FROM ($category_stats)
    WHERE cost_mean IS NOT NULL AND latency_ms_mean IS NOT NULL
)
SELECT own.*, count(rival.model) AS dominated_by, count(rival.model) = 0 AS on_frontier
FROM stats own
LEFT JOIN stats rival
    ON rival.query_category = own.query_category
    AND rival.cost_mean <= own.cost_mean
    AND rival.latency_ms_mean <= own.latency_ms_mean
    AND rival.quality_score_mean >= own.quality_score_mean
    AND (rival.cost_mean, rival.latency_ms_mean, rival.quality_score_mean)
        <> (own.cost_mean, own.latency_ms_mean, own.quality_score_mean)
GROUP BY ALL
