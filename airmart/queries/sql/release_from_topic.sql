WITH raw AS $part_topic_events, clean AS $part_clean
SELECT * FROM $part_country_mart
