WITH versions AS (
    SELECT
        request_id, NULL AS logged_at, NULL AS entry_id, user_id,
        coalesce(cost, 0) AS cost, month_start
    FROM ($logs)
    UNION ALL
    SELECT DISTINCT
        request_id, logged_at, entry_id, user_id, cost, date_trunc('month', logged_at)::DATE
    FROM ($entries) WHERE is_valid
), chained AS (
    SELECT *, lag(user_id) OVER earlier AS previous_user, lag(cost) OVER earlier AS previous_cost
    FROM versions
    WINDOW earlier AS (PARTITION BY request_id ORDER BY logged_at NULLS FIRST, entry_id)
), bookings AS (
    SELECT user_id, month_start, previous_user IS NULL AS is_charge, cost FROM chained
    UNION ALL
    SELECT previous_user, month_start, false, -previous_cost FROM chained
    WHERE previous_user IS NOT NULL
), totals AS (
    SELECT
        user_id,
        month_start,
        count(*) FILTER (is_charge) AS charge_count,
        sum(cost) FILTER (is_charge) AS charges,
        count(*) FILTER (NOT is_charge) AS adjustment_count,
        sum(cost) FILTER (NOT is_charge) AS adjustments,
        sum(cost) AS amount_due
    FROM bookings
    GROUP BY ALL
)
SELECT * REPLACE (
    if(abs(charges) >= 1e-9, charges, 0) AS charges,
    if(abs(adjustments) >= 1e-9, adjustments, 0) AS adjustments,
    if(abs(amount_due) >= 1e-9, amount_due, 0) AS amount_due
)
FROM totals
