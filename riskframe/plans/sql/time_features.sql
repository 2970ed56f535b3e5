-- UTC hour, day of month, month and year of each usable transaction.
WITH u AS (
  {usable_transactions}
)
SELECT TransactionId, TransactionStartTime,
       hour(TransactionStartTime)::INT AS TransactionHour,
       day(TransactionStartTime)::INT AS TransactionDay,
       month(TransactionStartTime)::INT AS TransactionMonth,
       year(TransactionStartTime)::INT AS TransactionYear
FROM u
