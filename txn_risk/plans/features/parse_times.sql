SELECT trans_num, transaction_time, birth_date FROM @checked_history
