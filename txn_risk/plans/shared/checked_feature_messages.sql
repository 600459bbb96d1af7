WITH texts AS (SELECT *, try(decode(msg_value)) AS payload FROM feature_messages),
decoded AS (SELECT * EXCLUDE (upstream), upstream.* FROM @decoded_payloads(texts))
SELECT *,
  if(is_malformed, 'malformed', concat_ws(',',
    if(event_id IS NULL, 'event_id', NULL),
    if(amt IS NULL, 'amt', NULL),
    if(category IS NULL, 'category', NULL),
    if(gender IS NULL, 'gender', NULL),
    if(city_pop IS NULL, 'city_pop', NULL),
    if(transaction_hour IS NULL, 'transaction_hour', NULL),
    if(day_of_week IS NULL, 'day_of_week', NULL),
    if(customer_age IS NULL, 'customer_age', NULL),
    if(merchant_distance_km IS NULL, 'merchant_distance_km', NULL))) AS reason
FROM decoded
