WITH logged AS MATERIALIZED $part_log_events,
    taken AS (FROM $part_topic_events SEMI JOIN $resume_topic_from_commits USING (partition_id, message_offset)),
    both_parts AS MATERIALIZED (FROM logged UNION ALL BY NAME FROM taken),
    first_states AS (WITH raw AS (FROM logged), clean AS $part_clean SELECT * FROM $part_latest),
    last_states AS (WITH raw AS (FROM both_parts), clean AS $part_clean SELECT * FROM $part_latest),
    first_summary AS (WITH raw AS (FROM logged) SELECT * FROM $part_status),
    last_summary AS (WITH raw AS (FROM both_parts) SELECT * FROM $part_status)
SELECT 1 AS run_no, raw_events AS new_events, distinct_aircraft AS changed_aircraft, * FROM first_summary
UNION ALL
SELECT 2, (SELECT count(*) FROM taken), (SELECT count(*) FROM (FROM last_states EXCEPT FROM first_states)), *
FROM last_summary
UNION ALL
SELECT 3, 0, 0, * FROM last_summary
