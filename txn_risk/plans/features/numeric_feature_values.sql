-- One row per payment and numeric feature.
SELECT trans_num, dataset, transaction_time, unnest([
  {slot: 0, feature: 'amt', x: amt},
  {slot: 1, feature: 'city_pop', x: city_pop},
  {slot: 2, feature: 'transaction_hour', x: transaction_hour},
  {slot: 3, feature: 'day_of_week', x: day_of_week},
  {slot: 4, feature: 'customer_age', x: customer_age},
  {slot: 5, feature: 'merchant_distance_km', x: merchant_distance_km}], recursive := true)
FROM $rows
