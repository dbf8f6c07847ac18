WITH raw AS $part_topic_events
SELECT DISTINCT * FROM $part_clean
