WITH payments AS (SELECT *, 'candidate' AS model_alias FROM @valid_history)
SELECT trans_num, transaction_date, fraud_score, flagged AS is_fraud, decision_threshold,
  model_name, model_alias, actual_is_fraud
FROM @model_scores(payments)
