WITH stats AS (
    SELECT month_start, query_category AS category, model, $model_means FROM ($scored) GROUP BY ALL
), pairs AS (
    SELECT month_start, category, $swap_columns, x.cost - y.cost AS cost_gap, $can_swap AS qualifies
    FROM stats x JOIN stats y USING (month_start, category)
    WHERE cost_gap IS NOT NULL
), following AS (
    SELECT * REPLACE ((month_start - INTERVAL 1 MONTH)::DATE AS month_start) FROM pairs
)
SELECT
    month_start,
    category,
    current_model,
    recommended_model,
    pairs.cost_gap,
    following.cost_gap AS next_cost_gap,
    following.quality_impact AS next_quality_impact,
    CASE following.qualifies
        WHEN true THEN 'held' WHEN false THEN 'failed' ELSE 'no_data'
    END AS outcome
FROM pairs LEFT JOIN following USING (month_start, category, current_model, recommended_model)
WHERE pairs.qualifies
