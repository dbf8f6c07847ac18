-- Each row of `points` with its aircraft's `previous` one, and the `seconds` and `km` between them.
SELECT *,
    date_diff('microsecond', previous.observed_at, observed_at) / 1e6 AS seconds,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(latitude - previous.latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(previous.latitude))
            * sin(radians(longitude - previous.longitude) / 2) ^ 2
    ))) AS km,
    coalesce(seconds <= 900, false) AND on_ground IS NOT TRUE AND previous.on_ground IS NOT TRUE AS flown
FROM (SELECT *, lag(points) OVER (PARTITION BY icao24 ORDER BY observed_at) AS previous FROM points)
