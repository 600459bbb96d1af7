WITH timed AS (
  SELECT date_trunc('hour', scored_at) AS grp, latency_seconds FROM prediction_log
  WHERE latency_seconds IS NOT NULL
), hours AS (SELECT grp, count(*) AS timed_rows FROM timed GROUP BY grp),
so_far AS (SELECT h.grp, latency_seconds FROM hours h JOIN timed t ON t.grp <= h.grp)
SELECT grp AS hour_start, timed_rows, own.p95, pooled.p95 AS cumulative_p95
FROM hours
JOIN @bucketed_p95(timed) own USING (grp)
JOIN @bucketed_p95(so_far) pooled USING (grp)
