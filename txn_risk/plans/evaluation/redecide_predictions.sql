SELECT event_id, model_name, fraud_score,
  if(is_fraud, 'fraud', 'legitimate') AS old_prediction,
  if(fraud_score >= 0.9637078::DOUBLE, 'fraud', 'legitimate') AS new_prediction,
  old_prediction <> new_prediction AS changed
FROM @current_predictions
