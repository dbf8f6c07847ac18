-- Each row of `raw` with the list of rules it breaks.
SELECT *, list_filter([
    CASE WHEN observed_at IS NULL THEN 'missing_observed_at' END,
    CASE WHEN coalesce(trim(icao24), '') = '' THEN 'missing_icao24' END,
    CASE WHEN (abs(longitude) <= 180) IS NOT TRUE THEN 'invalid_longitude' END,
    CASE WHEN (abs(latitude) <= 90) IS NOT TRUE THEN 'invalid_latitude' END,
    CASE WHEN (velocity BETWEEN 0 AND 388.89::DOUBLE) IS NOT TRUE THEN 'invalid_velocity' END,
    CASE WHEN (baro_altitude BETWEEN 0 AND 20000) IS NOT TRUE THEN 'invalid_altitude' END
], lambda fault: fault IS NOT NULL) AS faults
FROM raw
