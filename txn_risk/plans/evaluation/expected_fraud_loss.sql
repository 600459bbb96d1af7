WITH mapping AS MATERIALIZED @monotone_calibration,
lowest AS (SELECT model_name, min(probability) AS probability FROM mapping GROUP BY model_name),
let_through AS (
  SELECT model_name, scored_at, fraud_score, amt
  FROM @current_predictions JOIN @valid_history ON trans_num = event_id
  WHERE NOT flagged
), rated AS (
  SELECT p.*, coalesce(m.probability, l.probability) AS probability
  FROM let_through p
  ASOF LEFT JOIN mapping m ON m.model_name = p.model_name AND p.fraud_score >= m.fraud_score
  LEFT JOIN lowest l ON l.model_name = p.model_name
)
SELECT model_name, scored_at::DATE AS day, count(*) AS passed, sum(probability) AS expected_frauds,
  sum(probability * amt) AS expected_loss
FROM rated
GROUP BY ALL
