SELECT field_name, json_type, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
    min(landed_at) AT TIME ZONE 'UTC' AS first_landed_at, max(landed_at) AT TIME ZONE 'UTC' AS last_landed_at,
    field_name IN (SELECT field_name FROM $part_event_fields) AS contracted
FROM $part_line_fields
GROUP BY field_name, json_type
