SELECT
    column_name,
    column_value,
    count(*) AS request_count,
    row_number() OVER (
        PARTITION BY column_name ORDER BY request_count DESC, column_value
    )::INT AS position
FROM (
    UNPIVOT request_logs ON query_category, model, status INTO NAME column_name VALUE column_value
)
GROUP BY column_name, column_value
