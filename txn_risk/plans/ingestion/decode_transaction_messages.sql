SELECT msg_partition, msg_offset, msg_time, is_malformed, event_id, trans_date_trans_time, category,
  amt, gender, city_pop, lat, long, dob, merch_lat, merch_long, actual_is_fraud
FROM @checked_messages
