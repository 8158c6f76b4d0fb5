WITH spenders AS (
    SELECT user_id, coalesce(sum(cost), 0) AS total_cost, sum(total_cost) OVER () AS bill
    FROM ($logs)
    GROUP BY user_id
)
SELECT
    user_id,
    row_number() OVER ranking AS position,
    total_cost,
    sum(total_cost) OVER ranking AS cumulative_cost,
    if(round(bill, 8) = 0, NULL, cumulative_cost / bill) AS cumulative_share
FROM spenders
WINDOW ranking AS (ORDER BY round(total_cost, 8) DESC, user_id)
