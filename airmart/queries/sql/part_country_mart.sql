-- The country mart of `clean`.
WITH grouped AS (SELECT *, origin_country AS grouped_by FROM clean)
SELECT * RENAME (grouped_by AS origin_country) FROM $part_measures
