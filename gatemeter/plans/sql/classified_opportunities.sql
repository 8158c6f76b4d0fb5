WITH stats AS (
    SELECT category, model, $model_means
    FROM ($featured)
    WHERE status = 'success' AND quality_score IS NOT NULL
    GROUP BY ALL
)
SELECT category, $swap_columns
FROM stats x JOIN stats y USING (category)
WHERE $can_swap
