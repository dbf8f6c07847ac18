WITH days AS (SELECT * REPLACE (on_ground::VARCHAR AS on_ground), landed_at::DATE AS landing_date FROM $part_landed)
SELECT landing_date, field_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values, count(*) FILTER (NOT isfinite(value)) AS non_finite_rows,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value
FROM days UNPIVOT INCLUDE NULLS (
    value FOR field_name IN (longitude, latitude, baro_altitude, velocity, true_track, vertical_rate)
)
GROUP BY ALL
UNION ALL
SELECT landing_date, field_name, count(*), count(*) - count(value), count(DISTINCT value), NULL, NULL, NULL
FROM days UNPIVOT INCLUDE NULLS (
    value FOR field_name IN (observed_at, icao24, callsign, origin_country, on_ground, source)
)
GROUP BY landing_date, field_name
