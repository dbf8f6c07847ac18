SELECT time_bucket(INTERVAL 10 MINUTES, observed_at) AS window_start, origin_country, count(*) AS position_events,
    count(*) FILTER (on_ground IS NOT TRUE) AS airborne_events, max(baro_altitude_m) AS max_altitude_m,
    avg(speed_kmh) AS avg_speed_kmh
FROM $clean_positions
GROUP BY ALL
