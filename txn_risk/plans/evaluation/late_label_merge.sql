WITH final AS (
  SELECT event_id, report_id, verdict FROM label_reports WHERE verdict IN (0, 1)
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT event_id, model_name, fraud_score, is_fraud,
  coalesce(verdict, if(actual_is_fraud IN (0, 1), actual_is_fraud, NULL)) AS final_label,
  CASE WHEN verdict IS NOT NULL THEN 'report' WHEN final_label IS NOT NULL THEN 'log' ELSE 'none' END
    AS label_source,
  report_id,
  CASE final_label WHEN 1 THEN if(is_fraud, 'tp', 'fn') WHEN 0 THEN if(is_fraud, 'fp', 'tn') END AS outcome
FROM @current_predictions LEFT JOIN final USING (event_id)
