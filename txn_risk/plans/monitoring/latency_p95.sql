WITH timed AS (SELECT 0 AS grp, latency_seconds FROM prediction_log WHERE latency_seconds IS NOT NULL)
SELECT max(p95) AS latency_p95 FROM @bucketed_p95(timed)
