SELECT worker, bucket_no, upper_bound,
  count(*) FILTER (upper_bound IS NULL OR latency_seconds <= upper_bound) AS cumulative_count,
  sum(latency_seconds) AS total_seconds
FROM prediction_log, @latency_buckets
WHERE latency_seconds IS NOT NULL
GROUP BY ALL
