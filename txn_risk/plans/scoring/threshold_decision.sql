SELECT event_id, model_name, scored_at, fraud_score, decision_threshold,
  fraud_score >= decision_threshold AS flagged
FROM prediction_log
