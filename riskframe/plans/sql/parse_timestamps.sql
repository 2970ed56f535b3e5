-- Raw and parsed start time of each distinct transaction.
WITH d AS (SELECT DISTINCT TransactionId, TransactionStartTime FROM payment_txns),
p AS (
  SELECT TransactionId, TransactionStartTime AS raw_time,
         CASE WHEN regexp_full_match(TransactionStartTime,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
              THEN try_strptime(TransactionStartTime, '%Y-%m-%dT%H:%M:%SZ') END AS parsed_time
  FROM d)
SELECT TransactionId, raw_time, parsed_time, parsed_time IS NOT NULL AS is_valid FROM p
