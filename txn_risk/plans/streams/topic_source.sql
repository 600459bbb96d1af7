SELECT topic, arrived_at, msg_partition, msg_offset, msg_time, md5(msg_value) AS payload_md5
FROM transaction_messages
