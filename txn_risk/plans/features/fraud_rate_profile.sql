SELECT dataset, category, transaction_hour, count(*) AS transactions,
  count(*) FILTER (is_fraud = 1) AS frauds, frauds / transactions AS fraud_rate,
  sum(amt) AS total_amount, coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amount
FROM @labelled_history
GROUP BY CUBE (dataset, category, transaction_hour)
HAVING count(*) > 0
