WITH points AS $deduplicate_positions
SELECT icao24, leg_no, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS points,
    sum(IF(flown, km, 0)) AS distance_km, max(baro_altitude_m) AS max_altitude_m, max(speed_kmh) AS max_speed_kmh
FROM (
    SELECT *, count(*) FILTER (NOT flown) OVER (PARTITION BY icao24 ORDER BY observed_at) AS leg_no
    FROM $part_steps
    WHERE on_ground IS NOT TRUE
)
GROUP BY icao24, leg_no
