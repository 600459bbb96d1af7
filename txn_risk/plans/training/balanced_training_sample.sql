WITH train AS (SELECT * FROM @labelled_history WHERE dataset = 'train')
SELECT * FROM @balanced_draw(train)
