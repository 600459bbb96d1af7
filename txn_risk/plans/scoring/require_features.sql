SELECT msg_partition, msg_offset, event_id, amt, category, gender, city_pop, transaction_hour,
  day_of_week, customer_age, merchant_distance_km, reason AS errors
FROM @checked_feature_messages
