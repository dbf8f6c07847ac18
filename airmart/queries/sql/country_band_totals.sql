SELECT ['country_band', 'country', 'band', 'total'][grouping(origin_country, altitude_band) + 1] AS grain,
    origin_country, altitude_band, count(*) AS position_events, count(DISTINCT icao24) AS aircraft_count,
    avg(speed_kmh) AS avg_speed_kmh
FROM $clean_positions
GROUP BY CUBE (origin_country, altitude_band)
HAVING count(*) > 0
