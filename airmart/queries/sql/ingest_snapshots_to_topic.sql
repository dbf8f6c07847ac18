SELECT IF(icao24 != '', icao24, 'invalid-aircraft') AS message_key, * FROM $ingest_snapshots_to_log
