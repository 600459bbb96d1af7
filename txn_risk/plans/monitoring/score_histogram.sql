SELECT model_name, bucket_no, upper_bound,
  count(*) FILTER (upper_bound IS NULL OR fraud_score <= upper_bound) AS cumulative_count,
  avg(fraud_score) AS average_score
FROM prediction_log, @score_buckets
GROUP BY ALL
