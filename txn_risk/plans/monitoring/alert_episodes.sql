WITH observations AS (
  SELECT 'errors' AS rule, failed_at AS seen_at, true AS hit FROM scoring_errors
  UNION ALL SELECT 'errors', scored_at, false FROM prediction_log
  UNION ALL SELECT 'latency', scored_at, latency_seconds > 0.25 FROM prediction_log
  UNION ALL SELECT 'fraud_volume', scored_at, is_fraud FROM prediction_log
), firing AS (
  SELECT rule, date_trunc('hour', seen_at) AS hour, count(*) FILTER (hit) AS hits, count(hit) AS total
  FROM observations GROUP BY ALL HAVING total >= 5 AND 20 * hits > total
), marked AS (
  SELECT *, lag(hour) OVER (PARTITION BY rule ORDER BY hour) IS DISTINCT FROM hour - INTERVAL 1 HOUR AS opens
  FROM firing
), runs AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY rule ORDER BY hour) AS run FROM marked)
SELECT rule, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at,
  sum(hits)::BIGINT AS hits, sum(total)::BIGINT AS total, max(runs.hits / runs.total) AS peak_share
FROM runs
GROUP BY rule, run
