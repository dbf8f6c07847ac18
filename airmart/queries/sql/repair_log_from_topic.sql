WITH topic AS (
        SELECT decode(message_value) AS text, true AS drained, count(*) AS copies FROM topic_messages GROUP BY ALL
    ),
    log AS (
        SELECT line_text AS text, starts_with(file_name, 'topic_') AS drained, count(*) AS copies
        FROM $part_finished_lines
        GROUP BY ALL
    ),
    texts AS MATERIALIZED (
        SELECT text, coalesce(log.copies, 0) AS old_copies, coalesce(topic.copies, log.copies) AS new_copies
        FROM topic FULL JOIN log USING (text, drained)
    ),
    raw AS $part_decoded
SELECT origin_country,
    sum(old_copies)::BIGINT AS events_before,
    sum(greatest(new_copies - old_copies, 0))::BIGINT AS restored_events,
    sum(greatest(old_copies - new_copies, 0))::BIGINT AS dropped_events,
    sum(new_copies)::BIGINT AS events_after,
    count(DISTINCT lower(trim(icao24))) FILTER (old_copies > 0) AS aircraft_before,
    count(DISTINCT lower(trim(icao24))) AS aircraft_after
FROM $part_judged
WHERE len(faults) = 0
GROUP BY origin_country
