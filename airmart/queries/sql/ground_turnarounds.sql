WITH points AS (SELECT *, moved_at AS observed_at, movement = 'landing' AS on_ground FROM $takeoffs_and_landings)
SELECT (floor(previous.longitude)::INTEGER + 180) % 360 - 180 AS cell_lon,
    least(floor(previous.latitude)::INTEGER, 89) AS cell_lat,
    count(*) AS turnarounds, count(DISTINCT icao24) AS aircraft_count, median(seconds) AS median_duration_s
FROM $part_steps
WHERE previous.on_ground AND NOT on_ground AND seconds <= 86400 AND km <= 15
GROUP BY ALL
