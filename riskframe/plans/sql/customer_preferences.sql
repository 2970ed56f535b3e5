-- Most frequent provider, channel, UTC hour and pricing strategy per customer, ties to the smallest.
WITH u AS (
  {usable_transactions}
),
c AS (SELECT DISTINCT CustomerId FROM u WHERE CustomerId IS NOT NULL),
prov AS (SELECT CustomerId, ProviderId AS v FROM u WHERE CustomerId IS NOT NULL AND ProviderId IS NOT NULL
         GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, ProviderId) = 1),
chan AS (SELECT CustomerId, ChannelId AS v FROM u WHERE CustomerId IS NOT NULL AND ChannelId IS NOT NULL
         GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, ChannelId) = 1),
hr AS (SELECT CustomerId, hour(TransactionStartTime) AS v FROM u WHERE CustomerId IS NOT NULL
       GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, v) = 1),
ps AS (SELECT CustomerId, PricingStrategy AS v FROM u WHERE CustomerId IS NOT NULL AND PricingStrategy IS NOT NULL
       GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, PricingStrategy) = 1)
SELECT c.CustomerId,
       coalesce(prov.v, 'Unknown') AS PreferredProvider,
       coalesce(chan.v, 'Unknown') AS PreferredChannel,
       coalesce(hr.v, -1)::INT AS PreferredHour,
       coalesce(ps.v, -1)::INT AS MostCommonPricingStrategy
FROM c LEFT JOIN prov USING (CustomerId) LEFT JOIN chan USING (CustomerId)
       LEFT JOIN hr USING (CustomerId) LEFT JOIN ps USING (CustomerId)
