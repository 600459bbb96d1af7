SELECT avg(fraud_score) AS average_score FROM prediction_log
