-- The UTC time that time_text names, if it is ISO text.
CASE WHEN time_text NOT LIKE '0000%' AND regexp_full_match(
    time_text,
    '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?'
) THEN make_timestamp(epoch_us(try_cast(
    time_text || if(regexp_matches(time_text[20:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ
))) END
