WITH means AS (
    SELECT query_text, model, avg(cost) AS cost, avg(quality_score) AS quality
    FROM ($scored)
    WHERE cost IS NOT NULL
    GROUP BY ALL
)
SELECT
    a.model AS model_a,
    b.model AS model_b,
    count(*) AS shared_prompts,
    avg(a.quality) AS quality_a,
    avg(b.quality) AS quality_b,
    avg(a.cost) AS cost_a,
    avg(b.cost) AS cost_b
FROM means a JOIN means b USING (query_text)
WHERE a.model < b.model
GROUP BY ALL
