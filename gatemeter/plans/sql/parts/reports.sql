-- Each report once, with its rating checked.
SELECT DISTINCT
    report_id,
    request_id,
    timezone('UTC', reported_at) AS reported_at,
    latency_ms,
    status,
    CASE WHEN status = 'success' AND quality_score::VARCHAR NOT LIKE '%nan'
        THEN least(5, greatest(1, quality_score)) END AS quality_score
FROM request_telemetry
