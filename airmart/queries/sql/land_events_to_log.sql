SELECT * EXCLUDE (squawk, landed_at) FROM state_events
