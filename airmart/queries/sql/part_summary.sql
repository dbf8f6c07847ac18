-- The run summary of `raw`.
SELECT
    (SELECT count(*) FROM raw) AS raw_events,
    count(*) AS clean_events,
    (SELECT count(*) FROM $part_judged WHERE len(faults) > 0) AS rejected_events,
    count(DISTINCT icao24) AS distinct_aircraft,
    count(DISTINCT origin_country) AS countries,
    count(DISTINCT altitude_band) AS altitude_bands,
    round(10000 * count(*) / (SELECT nullif(count(*), 0) FROM raw)) / 100 AS acceptance_rate_pct
FROM $part_clean
