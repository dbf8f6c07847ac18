-- The events of all snapshots, with their times as text.
SELECT * REPLACE (strftime(observed_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS observed_at) FROM $ingest_snapshots_to_log
