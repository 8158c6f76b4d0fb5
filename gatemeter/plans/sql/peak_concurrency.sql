WITH flights AS (
    SELECT model, usage_date, timestamp, timestamp + to_milliseconds(latency_ms) AS ended
    FROM ($logs)
    WHERE latency_ms > 0
), starts AS (
    SELECT model, usage_date, timestamp, (
        SELECT count(*)
        FROM flights other
        WHERE other.model = own.model
            AND other.timestamp <= own.timestamp AND own.timestamp < other.ended
    ) AS in_flight
    FROM flights own
)
SELECT
    model,
    usage_date,
    max(in_flight) AS peak_in_flight,
    first(timestamp ORDER BY in_flight DESC, timestamp) AS peak_at,
    count(*) AS started_count
FROM starts
GROUP BY ALL
