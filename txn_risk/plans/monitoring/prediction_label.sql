SELECT event_id, model_name, scored_at, if(is_fraud, 'fraud', 'legitimate') AS prediction,
  CASE actual_is_fraud WHEN 0 THEN '0' WHEN 1 THEN '1' END AS actual,
  if(is_fraud, '1', '0') AS predicted
FROM prediction_log
