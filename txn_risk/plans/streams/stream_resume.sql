SELECT msg_partition, msg_offset, event_id, amt, category, gender, city_pop, transaction_hour,
  day_of_week, customer_age, merchant_distance_km,
  if(arrived_at < TIMESTAMP '2025-04-17 12:00:00', 1, 2) AS run_no
FROM @judged_messages
WHERE disposition = 'kept'
