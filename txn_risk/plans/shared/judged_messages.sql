-- Valid messages with their disposition. Each kept message leads to the next one of its id.
WITH RECURSIVE usable AS MATERIALIZED @valid_messages,
kept AS (
  SELECT event_id, min(arrival_no) AS arrival_no, arg_min(msg_time, arrival_no) AS msg_time
  FROM usable WHERE NOT is_late GROUP BY event_id
  UNION ALL
  SELECT m.event_id, min(m.arrival_no), arg_min(m.msg_time, m.arrival_no)
  FROM kept k JOIN usable m ON m.event_id = k.event_id
  WHERE NOT m.is_late AND m.arrival_no > k.arrival_no AND m.msg_time > k.msg_time + INTERVAL 10 MINUTE
  GROUP BY m.event_id
)
SELECT *,
  CASE WHEN is_late THEN 'late'
       WHEN arrival_no IN (SELECT arrival_no FROM kept) THEN 'kept'
       ELSE 'repeat' END AS disposition
FROM usable
