-- Confirmed fraud transactions per customer.
WITH u AS (
  {usable_transactions}
)
SELECT CustomerId, coalesce(sum(FraudResult), 0)::BIGINT AS FraudCount
FROM u WHERE CustomerId IS NOT NULL GROUP BY CustomerId
