SELECT trans_num, actual_is_fraud,
  count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_fraud)) AS weight
FROM @labelled_history
WHERE dataset = 'train'
