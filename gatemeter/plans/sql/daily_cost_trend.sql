WITH daily AS (
    SELECT model, usage_date AS day, count(*) AS requests, sum(cost) AS cost
    FROM ($logs)
    GROUP BY ALL
), calendar AS (
    SELECT model, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS usage_date
    FROM daily
    GROUP BY model
)
SELECT
    model,
    usage_date,
    coalesce(sum(requests) FILTER (day = usage_date), 0)::BIGINT AS row_count,
    coalesce(sum(cost) FILTER (day = usage_date), 0) AS total_cost,
    coalesce(sum(cost) FILTER (day >= usage_date - 6), 0) AS cost_7d,
    coalesce(sum(cost) FILTER (day >= date_trunc('month', usage_date)), 0) AS cost_month_to_date
FROM calendar JOIN daily USING (model)
WHERE day <= usage_date
GROUP BY model, usage_date
