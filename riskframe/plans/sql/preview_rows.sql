-- First and last five distinct raw rows by TransactionId.
WITH d AS (SELECT DISTINCT * FROM payment_txns),
h AS (SELECT 'head' AS side, (row_number() OVER (ORDER BY TransactionId))::INT AS rank, * FROM d),
t AS (SELECT 'tail' AS side, (row_number() OVER (ORDER BY TransactionId DESC))::INT AS rank, * FROM d)
SELECT * FROM h WHERE rank <= 5 UNION ALL SELECT * FROM t WHERE rank <= 5
