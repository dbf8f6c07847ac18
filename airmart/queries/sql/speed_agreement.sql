WITH points AS $deduplicate_positions, compared AS (
    SELECT icao24, km, (speed_kmh + previous.speed_kmh) * seconds / 7200 AS expected_km
    FROM $part_steps
    WHERE flown AND seconds BETWEEN 10 AND 120
)
SELECT icao24, count(*) AS compared_steps,
    count(*) FILTER (km > 1.25 * expected_km + 0.5) AS too_long_steps,
    count(*) FILTER (km < 0.75 * expected_km - 0.5) AS too_short_steps,
    100 * (compared_steps - too_long_steps - too_short_steps) / compared_steps AS agreement_pct
FROM compared
GROUP BY icao24
