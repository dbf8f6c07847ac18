WITH raw AS $part_log_events
SELECT file_name, count(*) AS raw_events, count(*) FILTER (len(faults) = 0) AS clean_events,
    count(*) FILTER (len(faults) > 0) AS rejected_events, max(instant) FILTER (len(faults) = 0) AS latest_event_at
FROM $part_timed
GROUP BY file_name
