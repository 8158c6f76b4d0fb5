SELECT DISTINCT entry_id, report_id, request_id, model, cost, latency_ms, status, quality_score
FROM ($entries) JOIN ($reports) USING (request_id)
WHERE reported_at BETWEEN logged_at - INTERVAL 5 MINUTE AND logged_at + INTERVAL 60 MINUTE
