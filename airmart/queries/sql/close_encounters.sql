WITH taken AS (
    SELECT *, date_trunc('minute', observed_at) AS minute_at
    FROM $deduplicate_positions
    WHERE on_ground IS NOT TRUE
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY icao24, minute_at)
)
SELECT minute_at, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
    ))) AS distance_km,
    abs(a.baro_altitude_m - b.baro_altitude_m) AS altitude_gap_m
FROM taken AS a JOIN taken AS b USING (minute_at)
WHERE a.icao24 < b.icao24 AND altitude_gap_m < 300 AND distance_km < 9.26
