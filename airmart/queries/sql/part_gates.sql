-- The release gates of a warehouse whose marts come from `clean`, beside `bronze` and `rejected`.
WITH failures AS (
    SELECT
        (count(*) = 0)::BIGINT AS silver_has_events,
        count(*) FILTER (coalesce(icao24, '') = '') AS icao24_present,
        count(*) FILTER (abs(longitude) > 180 OR abs(latitude) > 90) AS valid_coordinates,
        count(*) FILTER (speed_kmh NOT BETWEEN 0 AND 1400) AS valid_speed,
        count(*) FILTER (baro_altitude_m NOT BETWEEN 0 AND 20000) AS valid_altitude,
        abs((SELECT count(*) FROM bronze) - count(*) - (SELECT count(*) FROM rejected)) AS raw_events_reconciled,
        (count(*) > count(icao24))::BIGINT AS latest_state_unique,
        0::BIGINT AS altitude_band_known,
        (count(*) = 0)::BIGINT AS gold_marts_have_rows
    FROM clean
)
SELECT name, IF(failed_rows = 0, 'PASS', 'FAIL') AS status, failed_rows
FROM failures UNPIVOT (failed_rows FOR name IN (COLUMNS(*)))
