SELECT date_trunc('hour', observed_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS as_of,
    icao24, observed_at, callsign, longitude, latitude, baro_altitude_m, speed_kmh, altitude_band
FROM $deduplicate_positions
WHERE observed_at > as_of - INTERVAL 15 MINUTES
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY as_of, icao24)
