WITH segments AS (
  SELECT flagged, p.actual_is_fraud, amt, unnest([
    {model_name: model_name, dimension: 'category', segment: category},
    {model_name: model_name, dimension: 'gender', segment: gender},
    {model_name: model_name, dimension: 'hour', segment: transaction_hour::VARCHAR},
    {model_name: model_name, dimension: 'age', segment: (10 * floor(customer_age / 10))::BIGINT::VARCHAR}
  ]) AS grp
  FROM @labelled_predictions p JOIN @valid_history ON trans_num = event_id
), missed AS (
  SELECT grp, coalesce(sum(amt) FILTER (NOT flagged AND actual_is_fraud = 1), 0) AS missed_amount
  FROM segments GROUP BY grp
)
SELECT unnest(grp), tn, fp, fn, tp, "precision", recall,
  coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate, missed_amount
FROM @outcome_figures(segments) JOIN missed USING (grp)
