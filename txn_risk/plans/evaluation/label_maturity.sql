WITH horizons AS (
  SELECT *, unnest([1, 7, 30, 90]) AS horizon_days FROM @current_predictions
), known AS (
  SELECT {model_name: model_name, horizon_days: horizon_days} AS grp, flagged, verdict AS actual_is_fraud
  FROM horizons p
  LEFT JOIN (SELECT * FROM label_reports WHERE verdict IN (0, 1)) r
    ON r.event_id = p.event_id AND reported_at <= scored_at + to_days(horizon_days)
  QUALIFY row_number() OVER (
    PARTITION BY p.event_id, model_name, horizon_days ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT unnest(grp), unlabelled, tn, fp, fn, tp, "precision", recall, f1
FROM @outcome_figures(known)
JOIN (SELECT grp, count(*) FILTER (actual_is_fraud IS NULL) AS unlabelled FROM known GROUP BY grp) USING (grp)
