SELECT count(*) FILTER (is_fraud = 1) AS frauds, count(*) FILTER (is_fraud = 0) AS legitimate,
  legitimate / frauds AS fraud_weight
FROM @labelled_history
WHERE dataset = 'train'
