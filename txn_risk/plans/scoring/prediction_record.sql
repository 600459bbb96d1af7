WITH usable AS (SELECT *, 'candidate' AS model_alias FROM @checked_feature_messages WHERE reason = '')
SELECT msg_partition, msg_offset, event_id, fraud_score, flagged AS is_fraud, decision_threshold,
  model_name, model_alias, actual_is_fraud, arrived_at AS scored_at, msg_time
FROM @model_scores(usable)
