-- Each request's latest report and its number of reports.
SELECT *, count(*) OVER (PARTITION BY request_id) AS report_count
FROM ($reports)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, report_id DESC) = 1
