WITH target AS @valid_history,
changes AS (
  SELECT * FROM @checked_lines WHERE reason = ''
  QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY file_name DESC, line_no DESC) = 1
), merged AS (
  SELECT c.* REPLACE (coalesce(c.is_fraud, t.is_fraud) AS is_fraud),
    if(t.trans_num IS NULL, 'inserted', 'updated') AS action
  FROM changes c LEFT JOIN target t ON t.trans_num = c.trans_num
  UNION ALL BY NAME
  SELECT *, 'kept' AS action FROM target ANTI JOIN changes USING (trans_num)
)
SELECT trans_num, trans_date_trans_time, category, amt, gender, city_pop, lat, long, dob,
  merch_lat, merch_long, is_fraud, action, file_name AS source_file
FROM merged
