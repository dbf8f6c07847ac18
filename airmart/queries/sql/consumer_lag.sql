WITH pairs AS (
    SELECT group_id, unnest((SELECT list(DISTINCT partition_id) FROM topic_messages)) AS partition_id
    FROM (SELECT DISTINCT group_id FROM consumer_commits)
), positions AS (SELECT * FROM pairs LEFT JOIN $part_positions USING (group_id, partition_id))
SELECT positions.*, count(message_offset) AS unread_messages, min(sent_at) AT TIME ZONE 'UTC' AS oldest_unread_at
FROM positions
LEFT JOIN topic_messages AS messages
    ON messages.partition_id = positions.partition_id AND message_offset >= coalesce(committed_offset, message_offset)
GROUP BY ALL
