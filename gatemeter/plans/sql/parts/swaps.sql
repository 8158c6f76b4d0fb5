-- All swaps within the callers' categories, with both models' statistics as x and y.
WITH stats AS (
    SELECT
        query_category AS category,
        model,
        $model_means,
        sum(cost) AS cost_sum,
        (sum(tokens) FILTER (cost IS NOT NULL))::BIGINT AS billed_tokens,
        count(*) AS ratings,
        var_samp(quality_score) AS variance
    FROM ($scored)
    GROUP BY ALL
)
SELECT
    category,
    $swap_columns,
    (x.cost - y.cost) / nullif(x.cost, 0) * 100 AS cost_reduction_pct,
    x,
    y
FROM stats x JOIN stats y USING (category)
WHERE $can_swap
