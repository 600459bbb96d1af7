SELECT model_name, average_precision FROM @evaluation_report
