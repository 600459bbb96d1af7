-- The dashboard of the scoring stream without its latency, which depends on when the stream ran.
SELECT count(*) AS total_predictions,
  count(*) FILTER (is_fraud) AS fraud_predictions,
  count(*) FILTER (NOT is_fraud) AS legitimate_predictions,
  count(*) FILTER (is_fraud AND actual_is_fraud = 0) AS false_positives,
  count(*) FILTER (NOT is_fraud AND actual_is_fraud = 1) AS false_negatives,
  (SELECT count(*) FROM feature_messages) - count(*) AS prediction_errors,
  avg(fraud_score) AS average_score
FROM @prediction_record
