WITH graded AS (SELECT *, model_name AS grp FROM @labelled_predictions)
SELECT grp AS model_name, threshold, tp, fp, all_frauds - tp AS fn, "precision", recall,
  2 * tp / (tp + fp + all_frauds) AS f1
FROM @score_sweep(graded) s
QUALIFY row_number() OVER (PARTITION BY grp ORDER BY s.f1 DESC, threshold) = 1
