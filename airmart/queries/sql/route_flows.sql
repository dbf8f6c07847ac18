WITH movements AS (
    SELECT icao24, moved_at, movement,
        (floor(longitude)::INTEGER + 180) % 360 - 180 AS lon, least(floor(latitude)::INTEGER, 89) AS lat
    FROM $takeoffs_and_landings
)
SELECT lon AS from_lon, lat AS from_lat, later.lon AS to_lon, later.lat AS to_lat,
    count(*) AS flights, count(DISTINCT icao24) AS aircraft_count,
    median(date_diff('microsecond', moved_at, later.moved_at) / 1e6) AS median_duration_s
FROM (SELECT *, lead(movements) OVER (PARTITION BY icao24 ORDER BY moved_at) AS later FROM movements)
WHERE movement = 'takeoff' AND later.movement = 'landing' AND later.moved_at <= moved_at + INTERVAL 24 HOURS
GROUP BY ALL
