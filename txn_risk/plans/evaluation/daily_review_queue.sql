WITH served AS (
  SELECT * FROM prediction_log WHERE model_alias = 'production'
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY scored_at DESC, model_name DESC) = 1
)
SELECT scored_at::DATE AS day,
  (row_number() OVER (PARTITION BY scored_at::DATE ORDER BY fraud_score * amt DESC, event_id))::INTEGER
    AS "position",
  event_id, merchant, amt, fraud_score, fraud_score * amt AS exposure
FROM served JOIN @valid_history ON trans_num = event_id
QUALIFY "position" <= 50
