-- Rows that have JSON text in `payload`, with every known field if it has the right JSON type.
WITH objects AS (
  SELECT *,
    CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS j
  FROM $rows
), members AS (
  SELECT *, json_transform(j, '"MAP(VARCHAR, JSON)"').map_entries() AS entries FROM objects
), typed AS (
  SELECT * EXCLUDE (entries),
    map_from_entries([(e.key, e.value ->> '$') FOR e IN entries
                      IF json_type(e.value) = 'VARCHAR']) AS texts,
    map_from_entries([(e.key, try_cast(e.value AS BIGINT)) FOR e IN entries
                      IF json_type(e.value) IN ('BIGINT', 'UBIGINT')]) AS wholes,
    map_from_entries([(e.key, try_cast(e.value AS DOUBLE)) FOR e IN entries
                      IF json_type(e.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         AND isfinite(try_cast(e.value AS DOUBLE))]) AS numbers
  FROM members
)
SELECT * EXCLUDE (payload, j, texts, wholes, numbers),
  j IS NULL AS is_malformed,
  nullif(texts['event_id'], '') AS event_id,
  texts['trans_date_trans_time'] AS trans_date_trans_time,
  texts['category'] AS category,
  numbers['amt'] AS amt,
  texts['gender'] AS gender,
  try_cast(wholes['city_pop'] AS INTEGER) AS city_pop,
  numbers['lat'] AS lat,
  numbers['long'] AS long,
  texts['dob'] AS dob,
  numbers['merch_lat'] AS merch_lat,
  numbers['merch_long'] AS merch_long,
  try_cast(wholes['actual_is_fraud'] AS INTEGER) AS actual_is_fraud,
  {
    transaction_hour: try_cast(wholes['transaction_hour'] AS INTEGER),
    day_of_week: try_cast(wholes['day_of_week'] AS INTEGER),
    customer_age: numbers['customer_age'],
    merchant_distance_km: numbers['merchant_distance_km'],
    "partition": try_cast(wholes['partition'] AS INTEGER),
    "offset": wholes['offset']
  } AS upstream
FROM typed
