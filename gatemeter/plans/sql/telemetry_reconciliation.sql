WITH entries AS (
    SELECT request_id, count(DISTINCT entry_id) AS entries FROM raw_logs GROUP BY ALL
), reports AS (
    SELECT request_id, count(DISTINCT report_id) AS reports, count(DISTINCT status) AS statuses
    FROM request_telemetry
    GROUP BY ALL
)
SELECT
    request_id,
    CASE
        WHEN reports IS NULL THEN 'no_report'
        WHEN entries IS NULL THEN 'no_entry'
        WHEN statuses > 1 THEN 'status_conflict'
    END AS problem,
    coalesce(entries, 0) AS entry_count,
    coalesce(reports, 0) AS report_count
FROM entries FULL JOIN reports USING (request_id)
WHERE problem IS NOT NULL
