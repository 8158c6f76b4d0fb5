SELECT
    data_model AS model,
    count(*) AS row_count,
    lower(trim(data_model, ' ')) AS folded_name,
    count(*) OVER (PARTITION BY folded_name) AS spellings
FROM raw_logs
GROUP BY data_model
