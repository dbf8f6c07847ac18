-- The event in each message.
WITH texts AS (SELECT partition_id, message_offset, sent_at, decode(message_value) AS text FROM topic_messages)
SELECT * FROM $part_decoded
