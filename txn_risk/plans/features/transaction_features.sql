SELECT trans_num,
  if(isfinite(amt) AND amt >= 0, amt, NULL) AS amt,
  nullif(category, '') AS category,
  if(gender IN ('M', 'F'), gender, NULL) AS gender,
  if(city_pop >= 0, city_pop, NULL) AS city_pop,
  transaction_hour, day_of_week, customer_age, merchant_distance_km, actual_is_fraud
FROM @checked_history
