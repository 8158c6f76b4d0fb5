WITH measured AS (
    UNPIVOT (
        SELECT
            model,
            date_trunc('week', usage_date)::DATE AS own_week,
            COLUMNS('^(cost|input_tokens|output_tokens|latency_ms|quality_score)')::DOUBLE
        FROM ($logs)
        WHERE status = 'success'
    ) ON cost, input_tokens, output_tokens, latency_ms, quality_score INTO NAME metric VALUE value
), samples AS (
    SELECT model, own_week + 7 * age::INT AS week_start, metric, value, age = 0 AS in_week
    FROM measured, range(5) ages(age)
), shares AS (
    SELECT
        *,
        count_if(in_week) OVER so_far / count_if(in_week) OVER everything
            - count_if(NOT in_week) OVER so_far / count_if(NOT in_week) OVER everything AS gap
    FROM samples
    WINDOW everything AS (PARTITION BY model, week_start, metric),
        so_far AS (PARTITION BY model, week_start, metric ORDER BY value)
)
SELECT
    model,
    week_start,
    metric,
    count(*) FILTER (in_week) AS week_count,
    count(*) FILTER (NOT in_week) AS baseline_count,
    avg(value) FILTER (in_week) AS week_mean,
    avg(value) FILTER (NOT in_week) AS baseline_mean,
    max(abs(gap)) AS distance,
    distance > 1.95 * sqrt(1 / week_count + 1 / baseline_count) AS drifted
FROM shares
GROUP BY model, week_start, metric
HAVING week_count > 0 AND baseline_count > 0
