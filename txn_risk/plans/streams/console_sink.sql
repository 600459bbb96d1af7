SELECT disposition AS outcome, count(*) AS messages FROM @judged_messages GROUP BY ALL
UNION ALL
SELECT 'invalid', count(*) FROM @checked_messages WHERE reason <> '' HAVING count(*) > 0
