WITH listed AS (
  SELECT trans_num, actual_is_fraud, row_number() OVER (ORDER BY trans_num) AS ordinal
  FROM (SELECT trans_num, actual_is_fraud, unnest(range(copies)) FROM @labelled_history)
)
SELECT trans_num, actual_is_fraud, row_number() OVER (ORDER BY md5('shuffle:42:' || ordinal)) AS "position"
FROM listed
