WITH hours AS (
    SELECT date_trunc('hour', observed_at) AS hour_start, origin_country, count(DISTINCT icao24) AS aircraft_count,
        count(*) AS position_events, avg(baro_altitude_m) AS avg_altitude_m, avg(speed_kmh) AS avg_speed_kmh,
        count(*) FILTER (on_ground IS NOT TRUE) AS airborne_events, max(observed_at) AS latest_event_at
    FROM $clean_positions
    GROUP BY ALL
)
SELECT hours.*, hours.aircraft_count - coalesce(earlier.aircraft_count, 0) AS aircraft_change
FROM hours
LEFT JOIN hours AS earlier
    ON earlier.origin_country IS NOT DISTINCT FROM hours.origin_country
    AND earlier.hour_start = hours.hour_start - INTERVAL 1 HOUR
