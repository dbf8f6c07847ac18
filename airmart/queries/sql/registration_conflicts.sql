WITH reported AS (
    SELECT icao24, origin_country, count(*) AS events,
        nullif(upper(regexp_replace(origin_country, '^[\s\pZ]+|[\s\pZ]+\z', '', 'g')), '') AS name
    FROM $clean_positions
    GROUP BY ALL
)
SELECT icao24,
    CASE WHEN count(DISTINCT name) > 1 THEN 'different_countries' WHEN count(name) > 1 THEN 'spelling'
         ELSE 'missing_country' END AS conflict,
    count(*) AS reported_countries, sum(events)::BIGINT AS position_events,
    first(origin_country ORDER BY events DESC, origin_country) FILTER (name IS NOT NULL) AS prevailing_country,
    max(events) FILTER (name IS NOT NULL) AS prevailing_events
FROM reported
GROUP BY icao24
HAVING count(*) > 1
