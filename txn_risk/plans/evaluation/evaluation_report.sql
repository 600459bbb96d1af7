WITH graded AS (SELECT *, model_name AS grp FROM @labelled_predictions)
SELECT grp AS model_name, * EXCLUDE (grp) FROM @quality_metrics(graded)
