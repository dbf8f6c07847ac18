SELECT *, 1::BIGINT AS latest_rank FROM $aircraft_latest_state
