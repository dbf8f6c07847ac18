WITH raw AS $part_topic_events, states AS (
    SELECT *,
        IF(on_ground, 'ground', IF(baro_altitude < 3000, 'low', IF(baro_altitude < 9000, 'medium', 'cruise'))) AS band
    FROM $part_arrivals
    QUALIFY coalesce(instant > max(instant) OVER (
        PARTITION BY partition_id, aircraft ORDER BY message_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT partition_id, message_offset, aircraft AS icao24, instant AS observed_at,
    lag(band) OVER (PARTITION BY partition_id, aircraft ORDER BY message_offset) AS from_band, band AS to_band
FROM states
QUALIFY from_band != to_band
