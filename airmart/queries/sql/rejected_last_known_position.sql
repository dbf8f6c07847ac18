WITH raw AS (SELECT * FROM state_events), lost AS (
    SELECT lower(trim(icao24)) AS aircraft, instant, count(*) AS rejected_events
    FROM $part_timed
    WHERE trim(icao24) != '' AND instant IS NOT NULL AND list_has_any(faults, ['invalid_longitude', 'invalid_latitude'])
    GROUP BY ALL
)
SELECT aircraft AS icao24, instant AS observed_at, rejected_events, max(points.observed_at) AS known_at,
    arg_max(longitude, points.observed_at) AS known_longitude, arg_max(latitude, points.observed_at) AS known_latitude
FROM lost
LEFT JOIN $deduplicate_positions AS points
    ON points.icao24 = aircraft AND points.observed_at BETWEEN instant - INTERVAL 900 SECONDS AND instant
GROUP BY aircraft, instant, rejected_events
