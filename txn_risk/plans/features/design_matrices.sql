WITH payments AS @labelled_history, layout AS @fit_preprocessor,
scaled AS (
  SELECT trans_num, list((x - center) / spread ORDER BY slot) AS z
  FROM @numeric_feature_values(payments) JOIN layout USING (slot)
  GROUP BY trans_num
)
SELECT trans_num, dataset, amt, city_pop::DOUBLE AS city_pop,
  transaction_hour::DOUBLE AS transaction_hour, day_of_week::DOUBLE AS day_of_week,
  customer_age, merchant_distance_km,
  z[1] AS z_amt, z[2] AS z_city_pop, z[3] AS z_transaction_hour, z[4] AS z_day_of_week,
  z[5] AS z_customer_age, z[6] AS z_merchant_distance_km,
  c.slot AS category_slot, g.slot AS gender_slot, (SELECT count(*) FROM layout)::INTEGER AS width
FROM payments JOIN scaled USING (trans_num)
LEFT JOIN layout c ON c.feature = 'category' AND c.match_text = category
LEFT JOIN layout g ON g.feature = 'gender' AND g.match_text = gender
