-- Per `grp` and distinct score of labelled rows: what flagging from that score upwards gives.
WITH tallies AS (
  SELECT grp, fraud_score AS threshold,
    count(*) FILTER (actual_is_fraud = 1) AS frauds,
    count(*) FILTER (actual_is_fraud = 0) AS legitimate
  FROM $rows GROUP BY ALL
), counts AS (
  SELECT *,
    (sum(frauds) OVER above)::BIGINT AS tp,
    (sum(legitimate) OVER above)::BIGINT AS fp,
    (sum(frauds) OVER (PARTITION BY grp))::BIGINT AS all_frauds,
    (sum(legitimate) OVER (PARTITION BY grp))::BIGINT AS all_legitimate
  FROM tallies
  WINDOW above AS (PARTITION BY grp ORDER BY threshold DESC)
)
SELECT *,
  tp / (tp + fp) AS "precision",
  coalesce(tp / nullif(all_frauds, 0), 0) AS recall,
  2 * "precision" * recall / ("precision" + recall + 1e-10) AS f1
FROM counts
