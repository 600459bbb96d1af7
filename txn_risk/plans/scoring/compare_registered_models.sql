WITH payments AS (
  SELECT h.*, model_alias, model_alias AS grp FROM @labelled_history h, model_registry
  WHERE dataset = 'test'
), scored AS MATERIALIZED @model_scores(payments)
SELECT model_alias, model_name, decision_threshold,
  coalesce(COLUMNS('^(tn|fp|fn|tp|precision|recall|f1)$'), 0), roc_auc, average_precision
FROM model_registry LEFT JOIN @quality_metrics(scored) ON grp = model_alias
