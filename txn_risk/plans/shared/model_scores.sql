-- Rows that have the eight features and a `model_alias`, scored by walking that model's trees.
WITH RECURSIVE subjects AS MATERIALIZED (SELECT row_number() OVER () AS subject, * FROM $rows),
readings AS MATERIALIZED (
  SELECT subject, model_alias, unnest([
    {feature: 'amt', x: amt, text: NULL},
    {feature: 'category', x: NULL, text: category},
    {feature: 'gender', x: NULL, text: gender},
    {feature: 'city_pop', x: city_pop, text: NULL},
    {feature: 'transaction_hour', x: transaction_hour, text: NULL},
    {feature: 'day_of_week', x: day_of_week, text: NULL},
    {feature: 'customer_age', x: customer_age, text: NULL},
    {feature: 'merchant_distance_km', x: merchant_distance_km, text: NULL}], recursive := true)
  FROM subjects
),
model_terms AS (SELECT model_alias, unnest(terms, recursive := true) FROM model_registry),
model_nodes AS MATERIALIZED (SELECT model_alias, unnest(nodes, recursive := true) FROM model_registry),
walk AS (
  SELECT s.subject, n.* FROM subjects s JOIN model_nodes n ON n.model_alias = s.model_alias
  WHERE n.node_no = 0
  UNION ALL
  SELECT step.subject, n.*
  FROM (
    SELECT w.subject, w.model_alias, w.tree_no,
      if(if(w.match_text IS NULL, r.x, (r.text = w.match_text)::INTEGER) < w.cut,
         w.below_node, w.other_node) AS node_no
    FROM walk w JOIN readings r USING (subject, feature)
  ) step JOIN model_nodes n USING (model_alias, tree_no, node_no)
),
parts AS (
  SELECT subject, leaf AS part FROM walk WHERE leaf IS NOT NULL
  UNION ALL
  SELECT subject, weight * (if(match_text IS NULL, x, (text = match_text)::INTEGER) - center) / spread
  FROM readings JOIN model_terms USING (model_alias, feature)
),
margins AS (SELECT subject, sum(part) AS margin FROM parts GROUP BY subject),
paths AS (
  SELECT subject, list(leaf ORDER BY tree_no) AS leaves FROM walk WHERE leaf IS NOT NULL GROUP BY subject
)
SELECT s.*, m.model_name, m.model_version, m.decision_threshold, m.intercept, leaves,
  1 / (1 + exp(-(m.intercept + coalesce(margin, 0)))) AS fraud_score,
  fraud_score >= m.decision_threshold AS flagged
FROM subjects s
JOIN model_registry m USING (model_alias)
LEFT JOIN margins USING (subject)
LEFT JOIN paths USING (subject)
