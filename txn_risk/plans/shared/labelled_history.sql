SELECT * FROM @valid_history WHERE is_fraud IN (0, 1)
