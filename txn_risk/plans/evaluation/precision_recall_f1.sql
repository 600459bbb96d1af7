SELECT model_name, "precision", recall, f1 FROM @evaluation_report
