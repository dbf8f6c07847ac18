SELECT
    fetched_at AT TIME ZONE 'UTC' AS observed_at,
    state ->> 0 AS icao24,
    regexp_replace(nullif(state ->> 1, ''), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+\z', '', 'g')
        AS callsign,
    state ->> 2 AS origin_country,
    (state ->> 5)::DOUBLE AS longitude,
    (state ->> 6)::DOUBLE AS latitude,
    (state ->> 7)::DOUBLE AS baro_altitude,
    (state ->> 9)::DOUBLE AS velocity,
    (state ->> 10)::DOUBLE AS true_track,
    (state ->> 11)::DOUBLE AS vertical_rate,
    (state ->> 8)::BOOLEAN AS on_ground,
    'live' AS source
FROM (SELECT fetched_at, unnest(json_extract(payload, '$.states[*]')) AS state FROM api_snapshots)
