WITH graded AS (
  SELECT *, {model_name: model_name, week_start: date_trunc('week', scored_at)::DATE} AS grp
  FROM @labelled_predictions
), past AS (
  SELECT w.grp, fraud_score, actual_is_fraud
  FROM (SELECT DISTINCT grp FROM graded) w
  JOIN graded g ON g.model_name = w.grp.model_name AND g.grp.week_start < w.grp.week_start
), chosen AS (
  SELECT grp, threshold FROM @score_sweep(past)
  QUALIFY row_number() OVER (PARTITION BY grp ORDER BY f1 DESC, threshold) = 1
), replayed AS (
  SELECT grp, fraud_score >= threshold AS flagged, actual_is_fraud FROM graded JOIN chosen USING (grp)
)
SELECT c.grp.model_name AS model_name, c.grp.week_start AS week_start, threshold,
  r.tn, r.fp, r.fn, r.tp, r.f1, logged.f1 AS logged_f1
FROM chosen c
JOIN @outcome_figures(replayed) r USING (grp)
JOIN @outcome_figures(graded) logged USING (grp)
