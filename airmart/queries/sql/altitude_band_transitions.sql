WITH points AS $deduplicate_positions
SELECT previous.altitude_band AS from_band, altitude_band AS to_band, count(*) AS step_count,
    count(DISTINCT icao24) AS aircraft_count, sum(seconds) AS total_s
FROM $part_steps
WHERE seconds <= 900
GROUP BY ALL
