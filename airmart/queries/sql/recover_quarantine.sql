WITH raw AS (
    SELECT * REPLACE (0::DOUBLE AS baro_altitude)
    FROM state_events
    WHERE on_ground AND (baro_altitude IS NULL OR (baro_altitude < 0 AND isfinite(baro_altitude)))
)
SELECT * FROM $part_clean
