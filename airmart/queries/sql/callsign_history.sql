SELECT icao24, min(observed_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY icao24 ORDER BY valid_from) AS valid_to,
    callsign, max(observed_at) AS last_seen_at, count(*) AS points
FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY observed_at)
        - row_number() OVER (PARTITION BY icao24, callsign ORDER BY observed_at) AS island
    FROM $deduplicate_positions
    WHERE callsign IS NOT NULL
)
GROUP BY icao24, callsign, island
