WITH trials AS (
    SELECT icao24, unnest(['missing_origin_country', 'missing_on_ground', 'unknown_source']) AS rule_name,
        unnest([trim(origin_country) != '', on_ground IS NOT NULL, source IN ('live', 'sample')]) IS TRUE AS met,
        len(faults) = 0 AS valid
    FROM (WITH raw AS (SELECT * REPLACE (lower(trim(icao24)) AS icao24) FROM state_events) SELECT * FROM $part_judged)
)
SELECT rule_name, count(*) FILTER (valid AND NOT met) AS newly_rejected_events,
    count(DISTINCT icao24) FILTER (valid AND NOT met) AS affected_aircraft,
    count(DISTINCT icao24) FILTER (valid) - count(DISTINCT icao24) FILTER (valid AND met) AS lost_aircraft,
    round(10000 * count(*) FILTER (valid AND met) / count(*)) / 100 AS acceptance_rate_pct
FROM trials
GROUP BY rule_name
