SELECT trans_num, fraud_score, fraud_score AS loaded_score FROM @score_history
