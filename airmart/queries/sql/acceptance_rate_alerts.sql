WITH raw AS $part_landed, hours AS (
    SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS raw_events,
        count(*) FILTER (len(faults) = 0) AS clean_events,
        sum(raw_events) OVER day_before AS raw_before, sum(clean_events) OVER day_before AS clean_before
    FROM $part_judged
    GROUP BY hour_start
    WINDOW day_before AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT hour_start, raw_events, clean_events, 100 * clean_events / raw_events AS acceptance_rate_pct,
    100 * clean_before / raw_before AS baseline_pct,
    coalesce((20 * clean_events + raw_events) * raw_before < 20 * clean_before * raw_events, false) AS alert
FROM hours
