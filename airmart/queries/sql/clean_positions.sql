WITH raw AS (SELECT * FROM state_events)
SELECT * FROM $part_clean
