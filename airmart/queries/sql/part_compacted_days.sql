-- What compaction reports for each landing date, apart from the number of files it writes.
SELECT landing_date, count(DISTINCT file_name) AS source_files, count(*) AS line_count,
    count(DISTINCT line_text) AS distinct_lines, sum(strlen(line_text))::BIGINT AS line_bytes
FROM $part_finished_lines
JOIN (
    SELECT file_name, (min(landed_at) AT TIME ZONE 'UTC')::DATE AS landing_date FROM raw_log_lines GROUP BY file_name
) USING (file_name)
GROUP BY landing_date
