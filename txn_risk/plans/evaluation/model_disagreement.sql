WITH latest AS @current_predictions
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_events,
  count(*) FILTER (a.flagged AND b.flagged) AS both_flag,
  count(*) FILTER (a.flagged AND NOT b.flagged) AS only_a_flags,
  count(*) FILTER (b.flagged AND NOT a.flagged) AS only_b_flags,
  count(*) FILTER (a.flagged <> b.flagged AND a.actual_is_fraud = b.actual_is_fraud
                   AND a.flagged::INTEGER = a.actual_is_fraud) AS a_right,
  count(*) FILTER (a.flagged <> b.flagged AND a.actual_is_fraud = b.actual_is_fraud
                   AND b.flagged::INTEGER = b.actual_is_fraud) AS b_right,
  avg(abs(a.fraud_score - b.fraud_score)) AS mean_score_gap
FROM latest a JOIN latest b ON a.event_id = b.event_id AND a.model_name < b.model_name
GROUP BY ALL
