WITH spenders AS (
    SELECT
        model,
        user_id,
        count(*) AS row_count,
        coalesce(sum(cost), 0) AS total_cost,
        sum(total_cost) OVER (PARTITION BY model) AS model_cost
    FROM ($logs)
    GROUP BY model, user_id
)
SELECT
    model,
    row_number() OVER (
        PARTITION BY model ORDER BY round(total_cost, 8) DESC, user_id
    )::INT AS position,
    user_id,
    row_count,
    total_cost,
    if(round(model_cost, 8) = 0, NULL, total_cost / model_cost) AS share_of_model
FROM spenders
QUALIFY position <= 10
