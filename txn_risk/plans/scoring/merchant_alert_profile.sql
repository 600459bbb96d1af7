WITH payments AS (SELECT *, 'production' AS model_alias FROM @valid_history WHERE merchant IS NOT NULL)
SELECT merchant, count(*) AS transactions, count(DISTINCT cc_num) AS cards,
  count(*) FILTER (s.flagged) AS flagged,
  coalesce(sum(amt) FILTER (s.flagged), 0) AS flagged_amount,
  count(*) FILTER (s.flagged AND is_fraud = 0) AS false_alarms,
  median(fraud_score) AS median_score, max(fraud_score) AS max_score
FROM @model_scores(payments) s
GROUP BY merchant
