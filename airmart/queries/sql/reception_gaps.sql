WITH points AS $deduplicate_positions
SELECT (floor(previous.longitude)::INTEGER + 180) % 360 - 180 AS cell_lon,
    least(floor(previous.latitude)::INTEGER, 89) AS cell_lat,
    count(*) AS flown_steps, count(*) FILTER (seconds > 300) AS gaps,
    count(DISTINCT icao24) FILTER (seconds > 300) AS affected_aircraft, sum(seconds) FILTER (seconds > 300) AS silent_s
FROM $part_steps
WHERE flown
GROUP BY ALL
HAVING gaps > 0
