WITH fields AS (
    SELECT file_name, line_no,
        bool_or(json_type != 'null' AND (json_type != expected_type OR field_name = 'observed_at' AND NOT (
            regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            AND try_cast(text AS TIMESTAMP) IS NOT NULL
        ))) AS incompatible,
        bool_or(expected_type IS NULL) AS additive
    FROM $part_line_fields LEFT JOIN $part_event_fields USING (field_name)
    GROUP BY ALL
), lines AS (
    SELECT *, trim(line_text, ' ' || chr(9)) != '' AS judged,
        judged AND CASE WHEN json_valid(line_text) THEN json_type(line_text) != 'OBJECT' ELSE true END AS malformed
    FROM raw_log_lines LEFT JOIN fields USING (file_name, line_no)
)
SELECT file_name,
    count(*) FILTER (judged) AS line_count,
    count(*) FILTER (malformed) AS malformed_lines,
    count(*) FILTER (incompatible) AS incompatible_lines,
    count(*) FILTER (additive) AS additive_lines,
    min(line_no) FILTER (malformed OR incompatible) AS first_bad_line,
    IF(first_bad_line IS NOT NULL, 'breaking', IF(additive_lines > 0, 'additive', 'compatible')) AS verdict
FROM lines
GROUP BY file_name
