SELECT
    count(*) AS row_count,
    min(timestamp) AS first_timestamp,
    max(timestamp) AS last_timestamp,
    count(*) - count(timestamp) AS unreadable_timestamps,
    coalesce(sum(cost), 0) AS total_cost
FROM ($entries)
