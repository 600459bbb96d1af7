-- Every non-blank CSV line after a header, typed by that header, with the reason to reject it.
WITH split AS (
  SELECT *,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+')
         THEN [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)]
    END AS fields
  FROM csv_lines
), aligned AS (
  SELECT file_name, body.line_no, head.fields AS names,
    CASE WHEN len(body.fields) = len(head.fields) THEN body.fields END AS f
  FROM split body JOIN split head USING (file_name)
  WHERE head.line_no = 1 AND body.line_no > 1 AND regexp_matches(body.line_text, '\S')
), converted AS (
  SELECT *,
    [if(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(v AS DOUBLE), NULL)
     FOR v IN f] AS numbers,
    [if(regexp_full_match(v, '[+-]?\d+'), try_cast(v AS INTEGER), NULL) FOR v IN f] AS wholes
  FROM aligned
), typed AS (
  SELECT file_name, line_no, f IS NULL AS is_malformed,
    f[list_position(names, 'trans_num')] AS trans_num,
    f[list_position(names, 'trans_date_trans_time')] AS trans_date_trans_time,
    f[list_position(names, 'category')] AS category,
    numbers[list_position(names, 'amt')] AS amt,
    f[list_position(names, 'gender')] AS gender,
    wholes[list_position(names, 'city_pop')] AS city_pop,
    numbers[list_position(names, 'lat')] AS lat,
    numbers[list_position(names, 'long')] AS long,
    f[list_position(names, 'dob')] AS dob,
    numbers[list_position(names, 'merch_lat')] AS merch_lat,
    numbers[list_position(names, 'merch_long')] AS merch_long,
    wholes[list_position(names, 'is_fraud')] AS is_fraud
  FROM converted
)
SELECT *,
  if(is_malformed, 'malformed',
     concat_ws(',', if(trans_num IS NULL, 'trans_num', NULL), nullif(errors, ''))) AS reason
FROM @checked_payments(typed)
