SELECT msg_partition, msg_offset, event_id, disposition FROM @judged_messages
