WITH streamed AS MATERIALIZED @first_timely_messages,
sides AS (
  SELECT *, 'stream' AS side, 'candidate' AS model_alias FROM streamed
  UNION ALL BY NAME
  SELECT *, trans_num AS event_id, 'batch' AS side, 'candidate' AS model_alias FROM @valid_history
  WHERE trans_num IN (SELECT event_id FROM streamed)
), scored AS MATERIALIZED @model_scores(sides)
SELECT event_id,
  concat_ws(',',
    if(abs(b.amt - s.amt) > 1e-6, 'amt', NULL),
    if(b.category <> s.category, 'category', NULL),
    if(b.gender <> s.gender, 'gender', NULL),
    if(b.city_pop <> s.city_pop, 'city_pop', NULL),
    if(b.transaction_hour <> s.transaction_hour, 'transaction_hour', NULL),
    if(b.day_of_week <> s.day_of_week, 'day_of_week', NULL),
    if(abs(b.customer_age - s.customer_age) > 1e-6, 'customer_age', NULL),
    if(abs(b.merchant_distance_km - s.merchant_distance_km) > 1e-6, 'merchant_distance_km', NULL)
  ) AS differing,
  b.fraud_score AS batch_score, s.fraud_score AS stream_score,
  b.flagged <> s.flagged AS decision_differs
FROM scored b JOIN scored s USING (event_id)
WHERE b.side = 'batch' AND s.side = 'stream'
