SELECT rejection_reason, count(*) AS rejected_events,
    count(DISTINCT nullif(lower(trim(icao24)), '')) AS aircraft_count, count(*) OVER () AS distinct_reasons
FROM $rejected_positions
GROUP BY rejection_reason
