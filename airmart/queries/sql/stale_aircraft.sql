WITH raw AS (SELECT * FROM state_events), ages AS (
    SELECT icao24, max(observed_at) AS last_valid_at,
        date_diff('microsecond', last_valid_at, max(last_valid_at) OVER ()) / 1e6 AS age_s
    FROM $clean_positions
    GROUP BY icao24
)
SELECT ages.*, count(instant) AS rejected_since
FROM ages
LEFT JOIN $part_timed AS sent ON lower(trim(sent.icao24)) = ages.icao24 AND len(faults) > 0 AND instant > last_valid_at
WHERE age_s > 86400
GROUP BY ALL
