SELECT
    request_id, reported_at, latency_ms, status, quality_score,
    coalesce(report_count, 0) AS report_count
FROM (SELECT DISTINCT request_id FROM raw_logs) LEFT JOIN ($latest_reports) USING (request_id)
