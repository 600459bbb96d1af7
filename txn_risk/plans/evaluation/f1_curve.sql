SELECT model_name, threshold, f1 FROM @threshold_curve
