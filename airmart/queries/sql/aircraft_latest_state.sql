WITH clean AS $clean_positions
SELECT * FROM $part_latest
