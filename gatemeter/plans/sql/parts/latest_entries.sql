-- Each request's latest valid entry.
SELECT * FROM ($entries)
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC, entry_id DESC) = 1
