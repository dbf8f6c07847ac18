WITH whole AS (
    WITH raw AS (
        FROM state_events UNION ALL BY NAME FROM $part_snapshot_events UNION ALL BY NAME FROM $part_topic_events
    )
    SELECT * FROM $part_status
), logs AS (
    (WITH raw AS (FROM state_events) SELECT 'events' AS log_name, * FROM $part_summary)
    UNION ALL (WITH raw AS $part_snapshot_events SELECT 'snapshots', * FROM $part_summary)
    UNION ALL (WITH raw AS $part_topic_events SELECT 'topic', * FROM $part_summary)
)
SELECT *, (SELECT status FROM whole) AS status FROM logs
UNION ALL SELECT 'all', * FROM whole
