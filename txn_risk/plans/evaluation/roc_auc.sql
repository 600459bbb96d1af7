SELECT model_name, roc_auc FROM @evaluation_report
