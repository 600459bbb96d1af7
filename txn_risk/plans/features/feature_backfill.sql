WITH booked AS (SELECT *, trans_num AS event_id, 'history' AS origin FROM @valid_history),
recovered AS (
  SELECT *, 'topic' AS origin FROM @valid_messages ANTI JOIN booked USING (event_id)
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_no) = 1
)
SELECT event_id, transaction_date, amt, category, gender, city_pop, transaction_hour, day_of_week,
  customer_age, merchant_distance_km, actual_is_fraud, origin
FROM (SELECT * FROM booked UNION ALL BY NAME SELECT * FROM recovered)
