SELECT
    min(request_id) AS first_request_id,
    user_id,
    timestamp,
    model,
    count(*) AS copies,
    coalesce(sum(cost) - avg(cost), 0) AS excess_cost
FROM ($logs)
GROUP BY user_id, timestamp, model, input_tokens, output_tokens, query_text
HAVING copies > 1
