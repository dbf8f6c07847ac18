WITH totals AS (SELECT count(*) AS events, count(DISTINCT icao24) AS aircraft FROM $clean_positions)
SELECT 'gold.mart_country_airspace' AS table_name, origin_country AS group_name,
    row_number() OVER (ORDER BY aircraft_count DESC, position_events DESC, origin_country NULLS FIRST) AS row_no,
    position_events, aircraft_count
FROM $country_airspace
UNION ALL
SELECT 'gold.mart_altitude_distribution', altitude_band,
    row_number() OVER (ORDER BY position_events DESC, altitude_band), position_events, aircraft_count
FROM $altitude_distribution
UNION ALL SELECT 'stg_aircraft_positions', NULL, 1, events, aircraft FROM totals
UNION ALL SELECT 'int_aircraft_latest_state', NULL, 1, aircraft, aircraft FROM totals
UNION ALL SELECT 'gold.mart_aircraft_latest_state', NULL, 1, aircraft, aircraft FROM totals
