WITH raw AS $part_log_events
SELECT * FROM $part_summary
