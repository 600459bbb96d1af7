WITH ranked AS (
  SELECT *, row_number() OVER (model ORDER BY fraud_score DESC, event_id) AS place,
    count(*) OVER model AS n, sum(actual_is_fraud) OVER model AS all_frauds
  FROM @labelled_predictions
  WINDOW model AS (PARTITION BY model_name)
)
SELECT model_name, budget_per_mille, count(*) AS reviewed, min(fraud_score) AS lowest_score,
  count(*) FILTER (actual_is_fraud = 1) AS frauds_caught, frauds_caught / reviewed AS "precision",
  coalesce(frauds_caught / nullif(max(all_frauds), 0), 0) AS recall
FROM ranked, unnest([1, 5, 10, 20, 50, 100]) AS budgets(budget_per_mille)
WHERE place <= (n * budget_per_mille + 999) // 1000
GROUP BY model_name, budget_per_mille
