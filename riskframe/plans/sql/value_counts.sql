-- Frequency of each value of the main categorical columns, rank 1 most frequent, ties by text.
WITH v AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT ProviderId, ProductId, ProductCategory, ChannelId, PricingStrategy::VARCHAR AS PricingStrategy
             FROM payment_txns)
    ON ProviderId, ProductId, ProductCategory, ChannelId, PricingStrategy INTO NAME column_name VALUE value)
  WHERE value IS NOT NULL),
c AS (SELECT column_name, value, count(*)::BIGINT AS count FROM v GROUP BY 1, 2)
SELECT column_name, value, count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value))::INT AS rank
FROM c
