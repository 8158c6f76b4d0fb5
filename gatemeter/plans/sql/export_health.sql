WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY request_id ORDER BY logged_at, entry_id) AS nth
    FROM ($entries)
)
SELECT
    logged_at::DATE AS export_date,
    count(*) AS row_count,
    count(DISTINCT entry_id) AS entry_count,
    count(DISTINCT entry_id) FILTER (nth > 1) AS correction_entries,
    count(DISTINCT entry_id) FILTER (NOT is_valid) AS invalid_entries,
    count(DISTINCT entry_id) FILTER (
        is_valid AND timestamp::DATE < logged_at::DATE
    ) AS late_entries,
    count(DISTINCT entry_id) FILTER (is_valid AND timestamp > logged_at) AS future_entries
FROM numbered
GROUP BY ALL
