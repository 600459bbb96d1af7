WITH sightings AS (
  SELECT event_id, msg_time FROM @valid_messages
  UNION ALL BY NAME
  SELECT event_id, model_name, scored_at FROM prediction_log
)
SELECT event_id, count(msg_time) AS messages, count(scored_at) AS predictions,
  count(DISTINCT model_name) AS models,
  CASE WHEN predictions = 0 THEN 'unscored' WHEN messages = 0 THEN 'orphan'
       WHEN predictions > models THEN 'repeated' ELSE 'ok' END AS status,
  (epoch_us(min(scored_at)) - epoch_us(min(msg_time))) / 1e6 AS delay_seconds
FROM sightings
GROUP BY event_id
