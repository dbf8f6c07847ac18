WITH raw AS $part_topic_events, windows AS (
    SELECT faults,
        time_bucket(INTERVAL 5 MINUTES, sent_at AT TIME ZONE 'UTC') - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM $part_judged
)
SELECT window_start, rule_name, count(*) AS failed_events, raw_events
FROM (SELECT window_start, unnest(faults) AS rule_name FROM windows)
JOIN (SELECT window_start, count(*) AS raw_events FROM windows GROUP BY window_start) USING (window_start)
GROUP BY ALL
