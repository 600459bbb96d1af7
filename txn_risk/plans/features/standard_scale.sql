SELECT trans_num, COLUMNS('^z_') FROM @design_matrices
