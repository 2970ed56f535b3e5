-- Whole 24-hour periods from each customer's last transaction to one day after the latest overall.
WITH u AS (
  {usable_transactions}
),
snap AS (SELECT max(epoch(TransactionStartTime)) + 86400 AS s FROM u)
SELECT CustomerId, max(TransactionStartTime) AS LastTxnTime,
       floor((any_value(snap.s) - max(epoch(TransactionStartTime))) / 86400)::BIGINT AS Recency
FROM u, snap WHERE CustomerId IS NOT NULL GROUP BY CustomerId
