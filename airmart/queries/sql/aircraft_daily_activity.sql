WITH points AS $deduplicate_positions
SELECT icao24, observed_at::DATE AS event_date, count(*) AS points, count(DISTINCT callsign) AS callsigns,
    sum(IF(flown, seconds, 0)) AS airborne_s, sum(IF(flown, km, 0)) AS distance_km
FROM $part_steps
GROUP BY icao24, event_date
