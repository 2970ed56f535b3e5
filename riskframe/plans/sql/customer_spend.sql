-- Net spend, gross volume, count, mean and sample deviation of Value per customer.
WITH u AS (
  {usable_transactions}
)
SELECT CustomerId,
       coalesce(sum(Amount), 0.0)::DOUBLE AS NetSpend,
       coalesce(sum(Value), 0)::BIGINT AS GrossVolume,
       count(Value)::BIGINT AS TxnCount,
       avg(Value)::DOUBLE AS AvgTxnValue,
       coalesce(stddev_samp(Value), 0.0)::DOUBLE AS StdTxnValue
FROM u WHERE CustomerId IS NOT NULL GROUP BY CustomerId
