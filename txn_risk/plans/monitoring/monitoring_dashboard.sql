SELECT *
FROM @prediction_totals,
  (SELECT count(*) FILTER (is_fraud AND actual_is_fraud = 0) AS false_positives,
     count(*) FILTER (NOT is_fraud AND actual_is_fraud = 1) AS false_negatives
   FROM prediction_log),
  @error_count, @average_score, @latency_p95
