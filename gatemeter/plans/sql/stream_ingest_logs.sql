SELECT DISTINCT * EXCLUDE (logged_at, is_valid), timestamp::DATE AS usage_date
FROM ($entries)
WHERE is_valid
