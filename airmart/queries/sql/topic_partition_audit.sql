SELECT partition_id, count(*) AS messages, sum(octet_length(message_value))::BIGINT AS value_bytes,
    min(message_offset) AS first_offset, max(message_offset) AS last_offset,
    last_offset - first_offset + 1 - count(*) AS skipped_offsets,
    count(*) - count(DISTINCT message_value) AS repeated_values,
    count(*) FILTER (message_key IS DISTINCT FROM encode(IF(id != '', id, 'invalid-aircraft'))) AS wrong_keys,
    count(*) FILTER (sent_at < sent_before) AS time_reversals
FROM (
    SELECT *, CASE WHEN json_valid(decode(message_value)) THEN decode(message_value) ->> 'icao24' END AS id,
        lag(sent_at) OVER (PARTITION BY partition_id ORDER BY message_offset) AS sent_before
    FROM topic_messages
)
GROUP BY partition_id
