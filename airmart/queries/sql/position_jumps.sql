WITH points AS $deduplicate_positions
SELECT icao24, observed_at, previous.observed_at AS previous_at, km AS distance_km,
    km / (seconds / 3600) AS implied_speed_kmh
FROM $part_steps
WHERE km > 5 AND implied_speed_kmh > 1400
