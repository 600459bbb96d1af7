-- Each payment of the history once.
WITH counted AS (SELECT *, count(*) AS copies FROM card_transactions GROUP BY ALL)
SELECT *, is_fraud AS actual_is_fraud FROM @checked_payments(counted)
