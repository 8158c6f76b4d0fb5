SELECT request_id, '[Response to: ' || left(query_text, 50) || '...]' AS response_text
FROM request_logs
