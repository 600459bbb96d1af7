WITH seen AS (
  SELECT msg_time,
    max(msg_time) OVER (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock,
    row_number() OVER copies > 1 AS is_repeat,
    first_value(msg_time) OVER copies AS first_sent
  FROM @valid_messages
  WINDOW copies AS (PARTITION BY event_id ORDER BY arrival_no)
)
SELECT allowance_minutes, count(msg_time) AS messages,
  count(*) FILTER (msg_time < clock - to_minutes(allowance_minutes)) AS behind,
  count(*) FILTER (is_repeat) AS repeats,
  count(*) FILTER (msg_time > first_sent + to_minutes(allowance_minutes)) AS distant_repeats
FROM unnest([1, 5, 10, 30, 60, 1440]) AS allowances(allowance_minutes) LEFT JOIN seen ON true
GROUP BY allowance_minutes
