WITH train AS (SELECT * FROM @labelled_history WHERE dataset = 'train'),
vocabulary AS (
  SELECT 'category' AS feature, category AS match_text FROM train
  UNION
  SELECT 'gender', gender FROM train
)
SELECT slot, feature, NULL::VARCHAR AS match_text, avg(x) AS center,
  if(min(x) = max(x), 1, stddev_pop(x)) AS spread
FROM @numeric_feature_values(train)
GROUP BY slot, feature
UNION ALL
SELECT (5 + row_number() OVER (ORDER BY feature, match_text))::INTEGER, feature, match_text, 0, 1
FROM vocabulary
