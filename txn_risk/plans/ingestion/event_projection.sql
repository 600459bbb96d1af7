SELECT trans_num AS event_id, trans_date_trans_time, category, amt, gender, city_pop, lat, long, dob,
  merch_lat, merch_long, actual_is_fraud
FROM @valid_history
