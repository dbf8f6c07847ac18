WITH clean AS (SELECT * EXCLUDE (batch_date), min(batch_date) AS first_on FROM $part_daily_clean GROUP BY ALL),
    best AS (SELECT icao24, first_on, min(place) AS place FROM $part_ranked GROUP BY ALL),
    writes AS (SELECT * FROM best QUALIFY place = min(place) OVER (PARTITION BY icao24 ORDER BY first_on))
SELECT *
FROM $aircraft_latest_state
JOIN (
    SELECT icao24, min(first_on) AS inserted_on, max(first_on) AS changed_on, count(*) AS versions
    FROM writes
    GROUP BY icao24
) USING (icao24)
