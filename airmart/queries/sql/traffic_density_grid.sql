SELECT (floor(longitude)::INTEGER + 180) % 360 - 180 AS cell_lon, least(floor(latitude)::INTEGER, 89) AS cell_lat,
    altitude_band, count(*) AS position_events, count(DISTINCT icao24) AS aircraft_count,
    avg(speed_kmh) AS avg_speed_kmh
FROM $clean_positions
GROUP BY ALL
