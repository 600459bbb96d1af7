SELECT actual::VARCHAR AS actual, predicted::VARCHAR AS predicted, count(event_id) AS total
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
LEFT JOIN prediction_log ON actual_is_fraud = actual AND is_fraud::INTEGER = predicted
GROUP BY ALL
