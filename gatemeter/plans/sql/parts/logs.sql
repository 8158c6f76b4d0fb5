-- The request log with NaN as null, times in UTC, and each request's size and calendar periods.
-- NaN is found as text, because DuckDB skips isnan where a file's statistics do not mention one.
SELECT
    * REPLACE (
        timezone('UTC', timestamp) AS timestamp,
        if(cost::VARCHAR LIKE '%nan', NULL, cost) AS cost,
        if(quality_score::VARCHAR LIKE '%nan', NULL, quality_score) AS quality_score
    ),
    input_tokens::BIGINT + output_tokens AS tokens,
    CASE WHEN tokens < 200 THEN 'low' WHEN tokens < 800 THEN 'medium' ELSE 'high' END AS complexity,
    timezone('UTC', request_logs.timestamp)::DATE AS usage_date,
    date_trunc('month', usage_date)::DATE AS month_start
FROM request_logs
