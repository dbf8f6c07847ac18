WITH raw AS $part_landed, delays AS (
    SELECT source, date_diff('microsecond', instant, landed_at) / 1e6 AS delay,
        instant < max(instant) OVER (
            PARTITION BY aircraft ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ) AS overtaken
    FROM $part_arrivals
)
SELECT source,
    CASE WHEN delay < 0 THEN 'early' WHEN delay < 600 THEN 'under_10m' WHEN delay < 3600 THEN 'under_1h'
         WHEN delay < 86400 THEN 'under_1d' ELSE 'later' END AS delay_class,
    count(*) AS position_events, max(delay) AS max_delay_s, count(*) FILTER (overtaken) AS out_of_order_events
FROM delays
GROUP BY ALL
