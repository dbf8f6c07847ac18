WITH clean AS (SELECT *, count(*) AS repeats FROM $clean_positions GROUP BY ALL)
SELECT * EXCLUDE (repeats, place), (sum(repeats) OVER instant)::BIGINT AS copies, count(*) OVER instant AS variants
FROM $part_ranked
WINDOW instant AS (PARTITION BY icao24, observed_at)
QUALIFY place = min(place) OVER instant
