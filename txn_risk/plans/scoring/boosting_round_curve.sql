WITH payments AS (SELECT *, 'candidate' AS model_alias FROM @labelled_history WHERE dataset = 'test'),
reached AS (
  SELECT trans_num, is_fraud, intercept, decision_threshold,
    unnest(leaves) AS leaf, generate_subscripts(leaves, 1) AS trees
  FROM @model_scores(payments)
), staged AS (
  SELECT *,
    1 / (1 + exp(-intercept - sum(leaf) OVER (PARTITION BY trans_num ORDER BY trees))) AS score
  FROM reached
), tree_counts AS (
  SELECT DISTINCT unnest(nodes).tree_no + 1 AS trees FROM model_registry WHERE model_alias = 'candidate'
)
SELECT trees::INTEGER AS trees, avg(-ln(if(is_fraud = 1, score, 1 - score))) AS log_loss,
  count(*) FILTER (score >= decision_threshold AND is_fraud = 1) AS tp,
  count(*) FILTER (score >= decision_threshold AND is_fraud = 0) AS fp
FROM tree_counts LEFT JOIN staged USING (trees)
GROUP BY trees
