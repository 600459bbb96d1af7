SELECT *, '' AS errors FROM @event_projection
WHERE event_id IN (SELECT trans_num FROM card_transactions WHERE dataset = 'test')
