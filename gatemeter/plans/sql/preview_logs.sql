SELECT request_id, timestamp, user_id, model, query_category, cost, quality_score
FROM ($logs)
ORDER BY request_id
LIMIT 5
