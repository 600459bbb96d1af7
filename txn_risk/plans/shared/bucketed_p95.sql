-- Per `grp` of rows with a latency: the 95th percentile interpolated inside its bucket.
WITH counts AS (
  SELECT grp, bucket_no, lower_bound, upper_bound,
    0.95::DOUBLE * count(*) AS wanted,
    count(*) FILTER (upper_bound IS NULL OR latency_seconds <= upper_bound) AS through,
    count(*) FILTER (bucket_no > 1 AND latency_seconds <= lower_bound) AS below
  FROM $rows, @latency_buckets
  GROUP BY grp, bucket_no, lower_bound, upper_bound
)
SELECT grp,
  coalesce(lower_bound + (upper_bound - lower_bound) * (wanted - below) / (through - below), 10) AS p95
FROM counts
WHERE through >= wanted
QUALIFY row_number() OVER (PARTITION BY grp ORDER BY bucket_no) = 1
