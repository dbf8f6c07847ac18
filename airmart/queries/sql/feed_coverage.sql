SELECT icao24, count(*) FILTER (feed = 'snapshot') AS snapshot_events, count(*) FILTER (feed = 'topic') AS topic_events,
    count(*) FILTER (feed = 'log') AS log_events, count(DISTINCT observed_at) AS distinct_instants,
    max(observed_at) AS latest_event_at
FROM (
    (WITH raw AS $part_snapshot_events SELECT *, 'snapshot' AS feed FROM $part_clean)
    UNION ALL (WITH raw AS $part_topic_events SELECT *, 'topic' FROM $part_clean)
    UNION ALL (
        WITH raw AS (SELECT * FROM $part_log_events WHERE starts_with(file_name, 'direct_'))
        SELECT *, 'log' FROM $part_clean
    )
)
GROUP BY icao24
