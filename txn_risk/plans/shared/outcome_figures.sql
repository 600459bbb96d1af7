-- Per `grp` of rows with `flagged` and a label: the confusion matrix and what follows from it.
SELECT grp,
  count(*) FILTER (NOT flagged AND actual_is_fraud = 0) AS tn,
  count(*) FILTER (flagged AND actual_is_fraud = 0) AS fp,
  count(*) FILTER (NOT flagged AND actual_is_fraud = 1) AS fn,
  count(*) FILTER (flagged AND actual_is_fraud = 1) AS tp,
  coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
  coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM $rows
GROUP BY grp
