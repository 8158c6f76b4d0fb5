UNPIVOT (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (tokens, complexity, usage_date, month_start)))
    FROM ($logs)
) ON COLUMNS(*) INTO NAME column_name VALUE missing_count
