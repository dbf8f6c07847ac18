-- `state_events` with `landed_at` as UTC wall-clock time.
SELECT * REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at) FROM state_events
