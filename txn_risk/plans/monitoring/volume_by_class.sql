SELECT time_bucket(INTERVAL 5 SECOND, scored_at) AS step_start,
  count(*) FILTER (is_fraud) AS fraud, count(*) FILTER (NOT is_fraud) AS legitimate,
  (sum(fraud) OVER (ORDER BY step_start))::BIGINT AS cumulative_fraud,
  (sum(legitimate) OVER (ORDER BY step_start))::BIGINT AS cumulative_legitimate
FROM prediction_log
GROUP BY step_start
