WITH graded AS @labelled_predictions,
days AS (SELECT model_name, scored_at::DATE AS day, count(*) AS day_rows FROM graded GROUP BY ALL),
pooled AS (
  SELECT d AS grp, fraud_score, flagged, actual_is_fraud
  FROM days d JOIN graded g ON g.model_name = d.model_name AND scored_at::DATE BETWEEN day - 6 AND day
)
SELECT grp.*, * EXCLUDE (grp) FROM @quality_metrics(pooled)
