SELECT model_name, date_trunc('hour', scored_at) AS hour_start, count(*) AS predictions,
  count(*) FILTER (is_fraud) AS flagged,
  count(*) FILTER (is_fraud AND actual_is_fraud = 0) AS false_positives,
  count(*) FILTER (NOT is_fraud AND actual_is_fraud = 1) AS false_negatives,
  avg(fraud_score) AS average_score, max(latency_seconds) AS max_latency
FROM prediction_log
WHERE arrived_at <= scored_at + INTERVAL 10 MINUTE
GROUP BY ALL
