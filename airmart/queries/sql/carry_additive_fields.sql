WITH raw AS $part_log_events
SELECT field.key AS field_name, count(*) AS bronze_rows, count(*) FILTER (len(faults) > 0) AS rejected_rows,
    (SELECT count(*) FROM raw) - count(*) AS bronze_null_rows
FROM $part_judged, json_each(text) AS field
WHERE field.type != 'NULL' AND field.key NOT IN (SELECT field_name FROM $part_event_fields)
GROUP BY field.key
