-- The rows of `clean`, each aircraft's newest and greatest first.
SELECT *, row_number() OVER (
    PARTITION BY icao24
    ORDER BY observed_at DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST,
        longitude DESC NULLS LAST, latitude DESC NULLS LAST, baro_altitude_m DESC NULLS LAST,
        speed_kmh DESC NULLS LAST, true_track DESC NULLS LAST, vertical_rate DESC NULLS LAST,
        on_ground DESC NULLS LAST, altitude_band DESC NULLS LAST, source DESC NULLS LAST
) AS place
FROM clean
