-- Rows that have the ten payment fields, with their errors and derived features.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trans_date_trans_time,
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
          AND trans_date_trans_time NOT LIKE '0000%'
         THEN try_cast(regexp_replace(trans_date_trans_time, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    END AS transaction_time,
    CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d') AND dob NOT LIKE '0000%'
         THEN try_cast(dob AS DATE)
    END AS birth_date
  FROM $rows
)
SELECT *,
  concat_ws(',',
    if(transaction_time IS NOT NULL, NULL, 'trans_date_trans_time'),
    if(category <> '', NULL, 'category'),
    if(isfinite(amt) AND amt >= 0, NULL, 'amt'),
    if(gender IN ('M', 'F'), NULL, 'gender'),
    if(city_pop >= 0, NULL, 'city_pop'),
    if(abs(lat) <= 90, NULL, 'lat'),
    if(abs(long) <= 180, NULL, 'long'),
    if(birth_date IS NOT NULL, NULL, 'dob'),
    if(abs(merch_lat) <= 90, NULL, 'merch_lat'),
    if(abs(merch_long) <= 180, NULL, 'merch_long')) AS errors,
  transaction_time::DATE AS transaction_date,
  hour(transaction_time)::INTEGER AS transaction_hour,
  (isodow(transaction_time) - 1)::INTEGER AS day_of_week,
  (transaction_time::DATE - birth_date) / 365.25::DOUBLE AS customer_age,
  CASE WHEN abs(lat) <= 90 AND abs(merch_lat) <= 90 AND abs(long) <= 180 AND abs(merch_long) <= 180
       THEN 12742 * asin(least(1, sqrt(
              sin(radians(merch_lat - lat) / 2) ^ 2
              + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ^ 2)))
  END AS merchant_distance_km
FROM parsed
