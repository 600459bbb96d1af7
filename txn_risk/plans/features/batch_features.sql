SELECT trans_num, amt, category, gender, city_pop, transaction_hour, day_of_week, customer_age,
  merchant_distance_km, actual_is_fraud
FROM @valid_history
