SELECT count(*) AS total_predictions, count(*) FILTER (is_fraud) AS fraud_predictions,
  count(*) FILTER (NOT is_fraud) AS legitimate_predictions
FROM prediction_log
