SELECT model_name, threshold, "precision", recall FROM @threshold_curve
