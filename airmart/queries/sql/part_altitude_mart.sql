-- The altitude mart of `clean`.
WITH grouped AS (SELECT *, altitude_band AS grouped_by FROM clean)
SELECT grouped_by AS altitude_band, position_events, aircraft_count, avg_speed_kmh FROM $part_measures
