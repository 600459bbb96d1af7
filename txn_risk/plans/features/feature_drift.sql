WITH payments AS @valid_history, numbers AS @numeric_feature_values(payments),
cuts AS (
  SELECT feature, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts
  FROM (SELECT feature, list(x ORDER BY x) AS sorted FROM numbers WHERE dataset = 'train' GROUP BY feature)
), binned AS (
  SELECT dataset, transaction_time, feature, len([c FOR c IN cuts IF c < x])::VARCHAR AS bin
  FROM numbers JOIN cuts USING (feature)
  UNION ALL SELECT dataset, transaction_time, 'category', category FROM payments
  UNION ALL SELECT dataset, transaction_time, 'gender', gender FROM payments
), baseline AS (
  SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
  FROM binned WHERE dataset = 'train' GROUP BY feature, bin
), weekly AS (
  SELECT feature, date_trunc('week', transaction_time)::DATE AS week_start, bin, count(*) AS n
  FROM binned WHERE dataset = 'test' GROUP BY ALL
), weeks AS (
  SELECT feature, week_start, sum(n)::BIGINT AS week_rows FROM weekly
  WHERE EXISTS (FROM baseline) GROUP BY ALL
), shares AS (
  SELECT feature, week_start, week_rows,
    greatest(share, 0.0001) AS b, greatest(n / week_rows, 0.0001) AS w
  FROM weeks JOIN (SELECT DISTINCT feature, bin FROM binned) USING (feature)
  LEFT JOIN baseline USING (feature, bin)
  LEFT JOIN weekly USING (feature, week_start, bin)
)
SELECT feature, week_start, week_rows, sum((w - b) * ln(w / b)) AS psi FROM shares GROUP BY ALL
