WITH topic AS (SELECT decode(message_value) AS event_text, count(*) AS copies FROM topic_messages GROUP BY ALL),
    log AS (
        SELECT line_text AS event_text, count(*) AS copies
        FROM $part_finished_lines
        WHERE starts_with(file_name, 'topic_')
        GROUP BY ALL
    )
SELECT event_text, coalesce(topic.copies, 0) AS topic_copies, coalesce(log.copies, 0) AS log_copies,
    CASE WHEN log.copies IS NULL THEN 'not_in_log' WHEN topic.copies IS NULL THEN 'not_in_topic'
         WHEN log.copies > topic.copies THEN 'extra_copies' ELSE 'missing_copies' END AS finding
FROM topic FULL JOIN log USING (event_text)
WHERE topic.copies IS DISTINCT FROM log.copies
