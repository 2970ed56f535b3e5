-- The customer table: all fifteen behavioural features per non-null CustomerId.
WITH u AS (
  {usable_transactions}
),
snap AS (SELECT max(epoch(TransactionStartTime)) + 86400 AS s FROM u),
base AS (
  SELECT CustomerId,
         coalesce(sum(Amount), 0.0)::DOUBLE AS NetSpend,
         coalesce(sum(Value), 0)::BIGINT AS GrossVolume,
         count(Value)::BIGINT AS TxnCount,
         avg(Value)::DOUBLE AS AvgTxnValue,
         coalesce(stddev_samp(Value), 0.0)::DOUBLE AS StdTxnValue,
         count(DISTINCT ProductId)::BIGINT AS NumUniqueProducts,
         count(DISTINCT ProductCategory)::BIGINT AS NumUniqueCategories,
         count(DISTINCT ChannelId)::BIGINT AS NumUniqueChannels,
         coalesce(sum(FraudResult), 0)::BIGINT AS FraudCount,
         max(epoch(TransactionStartTime)) AS last_s
  FROM u WHERE CustomerId IS NOT NULL GROUP BY CustomerId),
prov AS (SELECT CustomerId, ProviderId AS v FROM u WHERE CustomerId IS NOT NULL AND ProviderId IS NOT NULL
         GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, ProviderId) = 1),
chan AS (SELECT CustomerId, ChannelId AS v FROM u WHERE CustomerId IS NOT NULL AND ChannelId IS NOT NULL
         GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, ChannelId) = 1),
hr AS (SELECT CustomerId, hour(TransactionStartTime) AS v FROM u WHERE CustomerId IS NOT NULL
       GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, v) = 1),
ps AS (SELECT CustomerId, PricingStrategy AS v FROM u WHERE CustomerId IS NOT NULL AND PricingStrategy IS NOT NULL
       GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, PricingStrategy) = 1),
wd AS (SELECT CustomerId, (isodow(TransactionStartTime) - 1) AS v FROM u WHERE CustomerId IS NOT NULL
       GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, v) = 1)
SELECT b.CustomerId, NetSpend, GrossVolume, TxnCount, AvgTxnValue, StdTxnValue,
       NumUniqueProducts, NumUniqueCategories, NumUniqueChannels,
       coalesce(prov.v, 'Unknown') AS PreferredProvider, FraudCount,
       coalesce(hr.v, -1)::INT AS PreferredHour,
       coalesce(ps.v, -1)::INT AS MostCommonPricingStrategy,
       coalesce(chan.v, 'Unknown') AS PreferredChannel,
       floor((snap.s - b.last_s) / 86400)::BIGINT AS Recency,
       coalesce(wd.v, -1)::INT AS PreferredDayOfWeek
FROM base b CROSS JOIN snap
     LEFT JOIN prov USING (CustomerId) LEFT JOIN chan USING (CustomerId)
     LEFT JOIN hr USING (CustomerId) LEFT JOIN ps USING (CustomerId) LEFT JOIN wd USING (CustomerId)
