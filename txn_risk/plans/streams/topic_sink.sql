SELECT event_id AS msg_key, event_id, amt, category, gender, city_pop, transaction_hour, day_of_week,
  customer_age, merchant_distance_km, actual_is_fraud,
  msg_partition AS "partition", msg_offset AS "offset", '' AS errors
FROM @judged_messages
WHERE disposition = 'kept'
