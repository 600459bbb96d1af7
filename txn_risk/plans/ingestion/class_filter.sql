SELECT trans_num, if(is_fraud = 1, 'fraud', 'legitimate') AS class_name FROM @labelled_history
