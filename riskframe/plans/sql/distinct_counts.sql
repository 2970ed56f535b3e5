-- Distinct non-null values of every raw column, text compared as stored.
WITH d AS (SELECT
  count(DISTINCT TransactionId) AS TransactionId,
  count(DISTINCT BatchId) AS BatchId,
  count(DISTINCT AccountId) AS AccountId,
  count(DISTINCT SubscriptionId) AS SubscriptionId,
  count(DISTINCT CustomerId) AS CustomerId,
  count(DISTINCT CurrencyCode) AS CurrencyCode,
  count(DISTINCT CountryCode) AS CountryCode,
  count(DISTINCT ProviderId) AS ProviderId,
  count(DISTINCT ProductId) AS ProductId,
  count(DISTINCT ProductCategory) AS ProductCategory,
  count(DISTINCT ChannelId) AS ChannelId,
  count(DISTINCT Amount) AS Amount,
  count(DISTINCT Value) AS Value,
  count(DISTINCT TransactionStartTime) AS TransactionStartTime,
  count(DISTINCT PricingStrategy) AS PricingStrategy,
  count(DISTINCT FraudResult) AS FraudResult
  FROM payment_txns)
SELECT column_name, n_distinct::BIGINT AS n_distinct FROM (UNPIVOT d ON COLUMNS(*) INTO NAME column_name VALUE n_distinct)
