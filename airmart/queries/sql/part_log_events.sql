-- The event in each line of a finished file.
WITH texts AS MATERIALIZED (SELECT file_name, line_text AS text FROM $part_finished_lines)
SELECT * FROM $part_decoded
