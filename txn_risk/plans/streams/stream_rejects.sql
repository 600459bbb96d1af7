SELECT 'transactions' AS source, msg_partition, msg_offset, event_id, reason
FROM @checked_messages WHERE reason <> ''
UNION ALL
SELECT 'features', msg_partition, msg_offset, event_id, reason
FROM @checked_feature_messages WHERE reason <> ''
