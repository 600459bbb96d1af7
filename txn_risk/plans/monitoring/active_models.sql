SELECT model_name, model_alias, count(*) AS predictions, count(DISTINCT worker) AS workers,
  min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at,
  max(scored_at) = max(max(scored_at)) OVER (PARTITION BY model_alias) AS is_current
FROM prediction_log
GROUP BY model_name, model_alias
