WITH usable AS (
  SELECT *,
    (SELECT arg_max(model_alias, (registered_at, model_version)) FROM model_registry
     WHERE registered_at <= msg_time) AS model_alias
  FROM @checked_feature_messages WHERE reason = ''
)
SELECT msg_partition, msg_offset, u.event_id, model_version, decision_threshold, fraud_score,
  flagged AS is_fraud
FROM usable u LEFT JOIN @model_scores(usable) USING (msg_partition, msg_offset)
