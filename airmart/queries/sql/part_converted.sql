-- The rows of `accepted` in the columns of the clean table.
SELECT
    IF(regexp_matches(observed_at, ':.*[Z+-]'), observed_at, observed_at || 'Z')::TIMESTAMPTZ AT TIME ZONE 'UTC'
        AS observed_at,
    lower(trim(icao24)) AS icao24,
    nullif(trim(callsign), '') AS callsign,
    origin_country, longitude, latitude,
    baro_altitude AS baro_altitude_m,
    round(velocity * 3.6::DOUBLE, 2) AS speed_kmh,
    true_track, vertical_rate, on_ground,
    IF(on_ground, 'ground', IF(baro_altitude < 3000, 'low', IF(baro_altitude < 9000, 'medium', 'cruise')))
        AS altitude_band,
    source
FROM accepted
