SELECT msg_partition, msg_offset, event_id, amt, category, actual_is_fraud
FROM @checked_messages
WHERE event_id IS NOT NULL
