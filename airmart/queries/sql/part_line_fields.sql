-- The top-level fields of each line that is a JSON object.
WITH objects AS MATERIALIZED (
    SELECT * FROM raw_log_lines WHERE CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
)
SELECT file_name, line_no, landed_at, field.key AS field_name, field.value ->> '$' AS text,
    CASE WHEN field.type = 'VARCHAR' THEN 'string'
         WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(field.type) END AS json_type
FROM objects, json_each(line_text) AS field
QUALIFY row_number() OVER (PARTITION BY file_name, line_no, field.key ORDER BY field.id DESC) = 1
