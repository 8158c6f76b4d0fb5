WITH days AS (
    SELECT
        user_id,
        month_start,
        usage_date,
        count(*) AS requests,
        coalesce(sum(cost), 0) AS day_cost,
        sum(day_cost) OVER (PARTITION BY user_id, month_start ORDER BY usage_date) AS so_far
    FROM ($logs)
    GROUP BY user_id, month_start, usage_date
)
SELECT
    user_id,
    month_start,
    min(usage_date) FILTER (round(so_far, 8) >= 0.25) AS crossed_on,
    sum(day_cost) AS month_cost,
    sum(requests)::BIGINT AS row_count
FROM days
GROUP BY user_id, month_start
HAVING crossed_on IS NOT NULL
