-- Distinct products, categories and channels per customer.
WITH u AS (
  {usable_transactions}
)
SELECT CustomerId,
       count(DISTINCT ProductId)::BIGINT AS NumUniqueProducts,
       count(DISTINCT ProductCategory)::BIGINT AS NumUniqueCategories,
       count(DISTINCT ChannelId)::BIGINT AS NumUniqueChannels
FROM u WHERE CustomerId IS NOT NULL GROUP BY CustomerId
