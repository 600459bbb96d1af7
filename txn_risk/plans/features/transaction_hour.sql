SELECT trans_num, transaction_hour FROM @checked_history
