-- The first prediction per event id of the whole real-time path, without its time of scoring.
WITH firsts AS (SELECT *, 'candidate' AS model_alias FROM @first_timely_messages)
SELECT event_id, fraud_score, flagged AS is_fraud, decision_threshold, model_name, model_alias,
  actual_is_fraud
FROM @model_scores(firsts)
