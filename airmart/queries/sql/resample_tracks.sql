WITH points AS $deduplicate_positions, minutes AS (
    SELECT *, unnest(range(
        date_trunc('minute', previous.observed_at) + INTERVAL 1 MINUTE, observed_at, INTERVAL 1 MINUTE
    )) AS minute_at
    FROM $part_steps
    WHERE seconds <= 300
), shares AS (
    SELECT *, date_diff('microsecond', previous.observed_at, minute_at) / 1e6 / seconds AS share,
        longitude - previous.longitude AS east,
        previous.longitude + share * IF(abs(east) > 180, east - 360 * sign(east), east) AS lon
    FROM minutes
)
SELECT icao24, observed_at AS minute_at, longitude, latitude, baro_altitude_m, false AS interpolated
FROM points
WHERE observed_at = date_trunc('minute', observed_at)
UNION ALL
SELECT icao24, minute_at, IF(abs(lon) > 180, lon - 360 * sign(lon), lon),
    previous.latitude + share * (latitude - previous.latitude),
    previous.baro_altitude_m + share * (baro_altitude_m - previous.baro_altitude_m), true
FROM shares
