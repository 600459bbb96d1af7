WITH payments AS (SELECT *, 'production' AS model_alias FROM @valid_history)
SELECT trans_num, fraud_score FROM @model_scores(payments)
