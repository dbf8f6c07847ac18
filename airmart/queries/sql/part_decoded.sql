-- The event in each `text` of `texts`.
SELECT
    text ->> 'observed_at' AS observed_at,
    text ->> 'icao24' AS icao24,
    text ->> 'callsign' AS callsign,
    text ->> 'origin_country' AS origin_country,
    (text ->> 'longitude')::DOUBLE AS longitude,
    (text ->> 'latitude')::DOUBLE AS latitude,
    (text ->> 'baro_altitude')::DOUBLE AS baro_altitude,
    (text ->> 'velocity')::DOUBLE AS velocity,
    (text ->> 'true_track')::DOUBLE AS true_track,
    (text ->> 'vertical_rate')::DOUBLE AS vertical_rate,
    (text ->> 'on_ground')::BOOLEAN AS on_ground,
    text ->> 'source' AS source,
    *
FROM texts
