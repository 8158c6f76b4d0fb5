SELECT entry_id, request_id, model, cost, latency_ms, status, quality_score
FROM ($entries) LEFT JOIN ($latest_reports) USING (request_id)
WHERE is_valid
