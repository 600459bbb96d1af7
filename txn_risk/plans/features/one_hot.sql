SELECT trans_num, category_slot, gender_slot FROM @design_matrices
