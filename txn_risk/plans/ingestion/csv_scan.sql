SELECT file_name, trans_num, trans_date_trans_time, category, amt, gender, city_pop, lat, long, dob,
  merch_lat, merch_long, is_fraud, reason AS errors
FROM @checked_lines
