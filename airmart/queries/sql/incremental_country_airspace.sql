WITH grouped AS (
    SELECT *, {'batch_date': published_on, 'origin_country': origin_country} AS grouped_by
    FROM (SELECT DISTINCT landed_at::DATE AS published_on FROM $part_landed)
    JOIN $part_daily_clean ON batch_date <= published_on
)
SELECT grouped_by.batch_date, grouped_by.origin_country, * EXCLUDE (grouped_by) FROM $part_measures
