SELECT trans_num, merchant_distance_km FROM @checked_history
