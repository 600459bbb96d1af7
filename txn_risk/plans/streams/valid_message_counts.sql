-- What reaches the watermark. What gets past it depends on the micro-batches, which SQL does not have.
SELECT event_id, count(*) AS messages FROM @valid_messages GROUP BY event_id
