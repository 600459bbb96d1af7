SELECT is_fraud AS label, count(*) AS class_rows,
  count(*) / sum(count(*)) OVER () AS share,
  sum(count(*)) OVER () / (2 * count(*)) AS balanced_weight,
  first_value(count(*)) OVER (ORDER BY is_fraud) / count(*) AS boosting_weight
FROM @labelled_history
WHERE dataset = 'train'
GROUP BY is_fraud
