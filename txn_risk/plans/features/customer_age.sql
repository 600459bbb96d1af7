SELECT trans_num, customer_age FROM @checked_history
