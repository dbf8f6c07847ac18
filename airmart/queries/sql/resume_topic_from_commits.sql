SELECT partition_id, message_offset, observed_at, icao24
FROM $part_topic_events
LEFT JOIN (SELECT * FROM $part_positions WHERE group_id = 'warehouse-sink') USING (partition_id)
WHERE message_offset >= coalesce(committed_offset, message_offset)
