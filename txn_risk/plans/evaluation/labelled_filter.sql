SELECT event_id, model_name, scored_at, is_fraud, actual_is_fraud
FROM prediction_log
WHERE actual_is_fraud IN (0, 1)
