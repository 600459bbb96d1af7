-- The isotonic fit at a score is the greatest, over stretches that start at or before it, of the
-- least fraud rate of such a stretch that reaches it. Only a score with fraud can start a pool.
WITH points AS (
  SELECT model_name, fraud_score, count(*) AS predictions, count(*) FILTER (actual_is_fraud = 1) AS frauds,
    sum(max(actual_is_fraud)) OVER (PARTITION BY model_name ORDER BY fraud_score) AS run
  FROM @labelled_predictions GROUP BY model_name, fraud_score
), runs AS (
  SELECT model_name, run, sum(predictions) AS n, sum(frauds) AS f FROM points GROUP BY ALL
), stretches AS (
  SELECT a.model_name, a.run AS first_run, b.run, sum(b.f) OVER so_far / sum(b.n) OVER so_far AS rate
  FROM runs a JOIN runs b ON a.model_name = b.model_name AND a.run <= b.run
  WINDOW so_far AS (PARTITION BY a.model_name, a.run ORDER BY b.run)
), floors AS (
  SELECT model_name, run, min(rate) OVER (PARTITION BY model_name, first_run ORDER BY run DESC) AS rate
  FROM stretches
)
SELECT model_name, fraud_score, predictions, frauds, probability
FROM points
JOIN (SELECT model_name, run, max(rate) AS probability FROM floors GROUP BY ALL) USING (model_name, run)
