-- Usable transactions: text time of exactly the form YYYY-MM-DDTHH:MM:SSZ naming a real
-- instant, parsed as UTC; one row per TransactionId (repeated deliveries are identical).
SELECT DISTINCT * EXCLUDE (TransactionStartTime),
       try_strptime(TransactionStartTime, '%Y-%m-%dT%H:%M:%SZ') AS TransactionStartTime
FROM payment_txns
WHERE regexp_full_match(TransactionStartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
  AND try_strptime(TransactionStartTime, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
