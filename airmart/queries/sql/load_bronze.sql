SELECT * EXCLUDE (file_name, text) FROM $part_log_events
