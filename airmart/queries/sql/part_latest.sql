-- The latest-state mart of `clean`.
SELECT * EXCLUDE (place) FROM $part_ranked WHERE place = 1
