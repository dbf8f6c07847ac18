SELECT partition_id, message_offset, observed_at, icao24
FROM $part_topic_events
ORDER BY message_offset, partition_id
LIMIT 500
