SELECT unnest(['original', 'replay']) AS log_name, *
FROM (
    SELECT icao24, count(*) AS line_count, count(DISTINCT observed_at) AS distinct_times
    FROM $part_topic_events
    GROUP BY icao24
)
