WITH weekly AS (SELECT *, date_trunc('week', scored_at)::DATE AS week_start FROM @current_predictions),
weeks AS (
  SELECT model_name, week_start, count(*) AS week_rows, avg(fraud_score) AS mean_score,
    avg(flagged::INTEGER) AS flagged_share, min(week_start) OVER (PARTITION BY model_name) AS first_week
  FROM weekly GROUP BY model_name, week_start
), gaps AS (
  SELECT w.*,
    count(*) FILTER (p.week_start = w.week_start) OVER (pair ORDER BY fraud_score) / week_rows
    - count(*) FILTER (p.week_start = first_week) OVER (pair ORDER BY fraud_score)
      / count(*) FILTER (p.week_start = first_week) OVER pair AS gap
  FROM weeks w JOIN weekly p ON p.model_name = w.model_name AND p.week_start IN (w.week_start, first_week)
  WINDOW pair AS (PARTITION BY w.model_name, w.week_start)
)
SELECT model_name, week_start, week_rows, mean_score, flagged_share, max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY ALL
