WITH gaps AS (
    SELECT *, observed_at > lag(observed_at) OVER (PARTITION BY icao24 ORDER BY observed_at) + INTERVAL 900 SECONDS
        AS after_gap
    FROM $clean_positions
)
SELECT icao24, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS position_events,
    max(baro_altitude_m) AS max_altitude_m
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY icao24 ORDER BY observed_at) AS session_no FROM gaps)
GROUP BY icao24, session_no
