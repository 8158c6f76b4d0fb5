WITH daily AS (
    SELECT user_id, usage_date, coalesce(sum(cost), 0) AS day_cost FROM ($logs) GROUP BY ALL
)
SELECT
    user_id, d.usage_date, d.day_cost, count(*) AS baseline_days, avg(b.day_cost) AS baseline_cost
FROM daily d JOIN daily b USING (user_id)
WHERE d.usage_date - b.usage_date BETWEEN 1 AND 28
GROUP BY user_id, d.usage_date, d.day_cost
HAVING baseline_days >= 3 AND baseline_cost > 1e-9 AND d.day_cost - 3 * baseline_cost > 1e-9
