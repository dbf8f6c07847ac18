WITH points AS (SELECT * FROM $deduplicate_positions WHERE on_ground IS NOT NULL),
    steps AS (SELECT * FROM $part_steps WHERE seconds <= 900)
SELECT icao24, observed_at AS moved_at, 'landing' AS movement, longitude, latitude, callsign
FROM steps
WHERE on_ground AND NOT previous.on_ground
UNION ALL
SELECT icao24, observed_at, 'takeoff', previous.longitude, previous.latitude, previous.callsign
FROM steps
WHERE previous.on_ground AND NOT on_ground
