SELECT model_name, tn, fp, fn, tp FROM @evaluation_report
