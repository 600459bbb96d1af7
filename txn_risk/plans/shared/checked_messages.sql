-- Every transaction message, decoded, with its features and the reason to reject it, if any.
WITH texts AS (SELECT *, try(decode(msg_value)) AS payload FROM transaction_messages),
decoded AS MATERIALIZED @decoded_payloads(texts)
SELECT *,
  arrived_at > msg_time + INTERVAL 10 MINUTE AS is_late,
  row_number() OVER (ORDER BY arrived_at, msg_partition, msg_offset) AS arrival_no,
  if(is_malformed, 'malformed',
     concat_ws(',', if(event_id IS NULL, 'event_id', NULL), nullif(errors, ''))) AS reason
FROM @checked_payments(decoded)
