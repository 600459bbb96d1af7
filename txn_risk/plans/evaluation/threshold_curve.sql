WITH graded AS (SELECT *, model_name AS grp FROM @labelled_predictions)
SELECT grp AS model_name, threshold, tp, fp, "precision", recall,
  coalesce(fp / nullif(all_legitimate, 0), 0) AS false_positive_rate, f1
FROM @score_sweep(graded)
