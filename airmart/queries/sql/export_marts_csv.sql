SELECT * FROM $aircraft_latest_state
