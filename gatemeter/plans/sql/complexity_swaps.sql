WITH stats AS (
    SELECT query_category AS category, complexity, model, $model_means FROM ($scored) GROUP BY ALL
)
SELECT category, complexity, $swap_columns
FROM stats x JOIN stats y USING (category, complexity)
WHERE $can_swap
