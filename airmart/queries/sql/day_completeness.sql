WITH landings AS (
    SELECT observed_at::DATE AS event_date, (batch_date - observed_at::DATE)::INTEGER AS days_late, icao24,
        batch_date = min(batch_date) OVER (PARTITION BY icao24, observed_at::DATE) AS is_first
    FROM $part_daily_clean
)
SELECT event_date, days_late, count(*) AS position_events, count(DISTINCT icao24) FILTER (is_first) AS new_aircraft,
    100 * sum(count(*)) OVER (PARTITION BY event_date ORDER BY days_late)
        / sum(count(*)) OVER (PARTITION BY event_date) AS complete_pct
FROM landings
GROUP BY event_date, days_late
