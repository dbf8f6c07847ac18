WITH raw AS $part_snapshot_events, clean AS $part_clean
SELECT * FROM $part_latest
