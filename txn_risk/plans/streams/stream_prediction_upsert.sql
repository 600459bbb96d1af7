SELECT event_id, model_name, fraud_score, is_fraud, decision_threshold, model_alias, actual_is_fraud,
  scored_at, min(scored_at) OVER prediction AS first_scored_at, count(*) OVER prediction AS deliveries
FROM prediction_log
WINDOW prediction AS (PARTITION BY event_id, model_name)
QUALIFY row_number() OVER (prediction ORDER BY scored_at DESC) = 1
