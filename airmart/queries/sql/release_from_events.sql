WITH gates AS $check_warehouse
SELECT 'release' AS section, 'status' AS name, min(status) AS status, NULL::DOUBLE AS value FROM gates
UNION ALL SELECT 'check', name, status, failed_rows FROM gates
UNION ALL SELECT 'metric', name, NULL, value
    FROM (SELECT COLUMNS(*)::DOUBLE FROM $run_summary) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
UNION ALL SELECT 'mart', 'gold.mart_country_airspace', NULL, count(*) FROM $country_airspace
UNION ALL SELECT 'mart', 'gold.mart_altitude_distribution', NULL, count(*) FROM $altitude_distribution
UNION ALL SELECT 'mart', 'gold.mart_aircraft_latest_state', NULL, count(*) FROM $aircraft_latest_state
