SELECT model_name,
  (SELECT min(b.bucket_no) FROM @score_buckets b WHERE fraud_score <= upper_bound) AS bucket_no,
  count(*) AS predictions, count(*) FILTER (actual_is_fraud = 1) AS frauds,
  avg(fraud_score) AS mean_score, avg(actual_is_fraud) AS fraud_rate,
  avg((fraud_score - actual_is_fraud) ^ 2) AS brier_score
FROM @labelled_predictions
GROUP BY 1, 2
