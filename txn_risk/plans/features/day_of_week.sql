SELECT trans_num, day_of_week FROM @checked_history
