SELECT * FROM @current_predictions WHERE actual_is_fraud IN (0, 1)
