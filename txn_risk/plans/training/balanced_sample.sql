WITH held_out AS (SELECT * FROM @labelled_history WHERE dataset = 'test')
SELECT trans_num, is_fraud AS actual_is_fraud, "position" FROM @balanced_draw(held_out)
