-- The largest balanced sample of labelled payments, drawn and shuffled with seed 42.
WITH drawn AS (
  SELECT trans_num, is_fraud FROM $rows
  QUALIFY row_number() OVER (PARTITION BY is_fraud ORDER BY md5('draw:42:' || trans_num))
    <= least(sum(is_fraud) OVER (), sum(1 - is_fraud) OVER ())
)
SELECT row_number() OVER (ORDER BY md5('shuffle:42:' || trans_num)) AS "position", * FROM drawn
