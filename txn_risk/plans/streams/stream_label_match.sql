SELECT DISTINCT event_id, model_name, scored_at, report_id, is_fraud, verdict,
  if(is_fraud = (verdict = 1), 't', 'f') || if(is_fraud, 'p', 'n') AS outcome
FROM prediction_log p JOIN label_reports r USING (event_id)
WHERE verdict IN (0, 1)
  AND reported_at BETWEEN scored_at AND scored_at + INTERVAL 30 DAY
  AND p.arrived_at <= scored_at + INTERVAL 7 DAY
  AND r.arrived_at <= reported_at + INTERVAL 7 DAY
