SELECT trans_num, copies, errors = '' AS is_valid, errors FROM @checked_history
