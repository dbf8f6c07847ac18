WITH raw AS (SELECT * REPLACE (lower(trim(icao24)) AS icao24) FROM state_events WHERE trim(icao24) != '')
SELECT rule_name, (row_number() OVER (PARTITION BY rule_name ORDER BY count(*) DESC, icao24))::INTEGER AS place,
    icao24, count(*) AS failed_events, raw_events
FROM (SELECT icao24, unnest(faults) AS rule_name FROM $part_judged)
JOIN (SELECT icao24, count(*) AS raw_events FROM raw GROUP BY icao24) USING (icao24)
GROUP BY rule_name, icao24, raw_events
QUALIFY place <= 20
