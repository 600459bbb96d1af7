SELECT model_name, actual::VARCHAR AS actual, predicted::VARCHAR AS predicted,
  count(*) FILTER (actual_is_fraud = cells.actual AND is_fraud::INTEGER = cells.predicted) AS total
FROM prediction_log, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
WHERE actual_is_fraud IN (0, 1)
GROUP BY ALL
