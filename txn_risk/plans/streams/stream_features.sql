SELECT event_id, amt, category, gender, city_pop, transaction_hour, day_of_week, customer_age,
  merchant_distance_km, actual_is_fraud, msg_partition, msg_offset
FROM @first_timely_messages
