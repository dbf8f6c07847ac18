SELECT * EXCLUDE (partition_id, message_offset, sent_at, text, known),
    coalesce(array_to_string(list_sort(list_distinct(
        list_filter(json_keys(text), lambda name: NOT list_contains(known, name))
    )), ','), '') AS extra_fields
FROM (SELECT *, (SELECT list(field_name) FROM $part_event_fields) AS known FROM $part_topic_events)
