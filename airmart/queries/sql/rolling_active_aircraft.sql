WITH sightings AS (
    SELECT DISTINCT origin_country, icao24, date_trunc('hour', observed_at) AS seen FROM $clean_positions
)
SELECT hours.*,
    count(DISTINCT icao24) FILTER (seen > hour_start - INTERVAL 24 HOURS) AS active_24h,
    count(DISTINCT icao24) - count(DISTINCT icao24) FILTER (seen < hour_start) AS new_aircraft,
    count(DISTINCT icao24) AS aircraft_to_date
FROM (SELECT DISTINCT origin_country, seen AS hour_start FROM sightings) AS hours
JOIN sightings ON sightings.origin_country IS NOT DISTINCT FROM hours.origin_country AND seen <= hour_start
GROUP BY ALL
