SELECT *, is_fraud AS flagged FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY event_id, model_name ORDER BY scored_at DESC) = 1
