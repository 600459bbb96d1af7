SELECT trans_num, transaction_time,
  row_number() OVER by_time AS "position",
  if(row_number() OVER by_time <= count(*) OVER () * 4 // 5, 'fit', 'validation') AS split
FROM @labelled_history
WHERE dataset = 'train'
WINDOW by_time AS (ORDER BY transaction_time, trans_num)
