WITH scores AS (SELECT unnest([model_name, NULL]) AS grp, fraud_score FROM prediction_log),
timed AS (
  SELECT unnest([worker, NULL]) AS grp, latency_seconds FROM prediction_log WHERE latency_seconds IS NOT NULL
)
SELECT 'score' AS metric, grp AS series, bucket_no, upper_bound,
  count(*) FILTER (upper_bound IS NULL OR fraud_score <= upper_bound) AS cumulative_count,
  sum(fraud_score) AS value_sum, NULL::DOUBLE AS p95
FROM scores, @score_buckets
GROUP BY grp, bucket_no, upper_bound
UNION ALL
SELECT 'latency', timed.grp, bucket_no, upper_bound,
  count(*) FILTER (upper_bound IS NULL OR latency_seconds <= upper_bound), sum(latency_seconds), p95
FROM timed JOIN @bucketed_p95(timed) estimates ON timed.grp IS NOT DISTINCT FROM estimates.grp, @latency_buckets
GROUP BY timed.grp, bucket_no, upper_bound, p95
