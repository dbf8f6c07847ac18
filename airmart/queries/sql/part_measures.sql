-- The measures of the marts per `grouped_by` of the clean rows in `grouped`. Decimal sums make the means exact.
SELECT
    grouped_by,
    count(DISTINCT icao24) AS aircraft_count,
    count(*) AS position_events,
    ((sum(baro_altitude_m::DECIMAL(18, 8)) * 200000000)::HUGEINT + 1000000 * count(*)) // (2000000 * count(*)) / 100
        AS avg_altitude_m,
    ((sum(speed_kmh::DECIMAL(18, 2)) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS avg_speed_kmh,
    count(*) FILTER (on_ground IS NOT TRUE) AS airborne_events,
    max(observed_at) AS latest_event_at
FROM grouped
GROUP BY grouped_by
