-- Per `grp` of scored, decided and labelled rows: the nine metrics.
SELECT *
FROM @outcome_figures
JOIN (
  SELECT grp,
    sum(frauds * (all_legitimate - fp + legitimate / 2))
      / nullif(max(all_frauds * all_legitimate), 0) AS roc_auc,
    sum(frauds * "precision") / nullif(max(all_frauds), 0) AS average_precision
  FROM @score_sweep
  GROUP BY grp
) USING (grp)
