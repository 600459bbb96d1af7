SELECT msg_partition, msg_offset, msg_time, is_malformed, event_id, amt, category, gender, city_pop,
  transaction_hour, day_of_week, customer_age, merchant_distance_km, actual_is_fraud,
  "partition", "offset"
FROM @checked_feature_messages
