WITH staging AS $clean_positions, latest AS $aircraft_latest_state,
    countries AS $country_airspace, bands AS $altitude_distribution
SELECT *, IF(failures = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'stg_aircraft_positions', 'observed_at', 'not_null', count(*) - count(observed_at) FROM staging
    UNION ALL SELECT 'stg_aircraft_positions', 'icao24', 'not_null', count(*) - count(icao24) FROM staging
    UNION ALL SELECT 'stg_aircraft_positions', 'origin_country', 'not_null', count(*) - count(origin_country)
        FROM staging
    UNION ALL SELECT 'int_aircraft_latest_state', 'icao24', 'not_null', count(*) - count(icao24) FROM latest
    UNION ALL SELECT 'int_aircraft_latest_state', 'icao24', 'unique', count(icao24)
        FROM (SELECT icao24 FROM latest GROUP BY icao24 HAVING count(*) > 1)
    UNION ALL SELECT 'mart_country_airspace', 'origin_country', 'not_null', count(*) - count(origin_country)
        FROM countries
    UNION ALL SELECT 'mart_country_airspace', 'aircraft_count', 'not_null', count(*) - count(aircraft_count)
        FROM countries
    UNION ALL SELECT 'mart_altitude_distribution', 'altitude_band', 'not_null', count(*) - count(altitude_band)
        FROM bands
    UNION ALL SELECT 'mart_altitude_distribution', 'position_events', 'not_null', count(*) - count(position_events)
        FROM bands
    UNION ALL SELECT 'mart_altitude_distribution', 'altitude_band', 'accepted_values', count(DISTINCT altitude_band)
        FROM bands WHERE altitude_band NOT IN ('ground', 'low', 'medium', 'cruise')
) AS tests(model, column_name, test_name, failures)
