-- The non-blank lines of finished files.
SELECT * FROM raw_log_lines WHERE ends_with(file_name, '.jsonl') AND trim(line_text, ' ' || chr(9)) != ''
