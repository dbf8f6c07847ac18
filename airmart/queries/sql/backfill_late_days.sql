SELECT observed_at::DATE AS event_date,
    count(*) FILTER (NOT late) AS rows_before, count(*) FILTER (late) AS rows_added, count(*) AS rows_after,
    count(DISTINCT icao24) FILTER (NOT late) AS aircraft_before, count(DISTINCT icao24) AS aircraft_after,
    bool_or(late) AS touched
FROM (SELECT *, batch_date = (SELECT max(landed_at)::DATE FROM $part_landed) AS late FROM $part_daily_clean)
GROUP BY event_date
