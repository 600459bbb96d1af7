WITH priced AS (
  SELECT model_name, fraud_score, p.actual_is_fraud * amt AS stolen
  FROM @labelled_predictions p JOIN @valid_history ON trans_num = event_id
), choices AS (
  SELECT model_name, fraud_score AS threshold, count(*) OVER flagged AS reviewed,
    25 * count(*) OVER flagged + sum(stolen) OVER model - sum(stolen) OVER flagged AS cost,
    sum(stolen) OVER model AS unflagged_cost
  FROM priced
  WINDOW model AS (PARTITION BY model_name), flagged AS (PARTITION BY model_name ORDER BY fraud_score DESC)
)
SELECT * FROM choices QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY cost, reviewed) = 1
