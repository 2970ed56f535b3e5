-- Null values of every raw column.
WITH d AS (SELECT
  count(*) - count(TransactionId) AS TransactionId,
  count(*) - count(BatchId) AS BatchId,
  count(*) - count(AccountId) AS AccountId,
  count(*) - count(SubscriptionId) AS SubscriptionId,
  count(*) - count(CustomerId) AS CustomerId,
  count(*) - count(CurrencyCode) AS CurrencyCode,
  count(*) - count(CountryCode) AS CountryCode,
  count(*) - count(ProviderId) AS ProviderId,
  count(*) - count(ProductId) AS ProductId,
  count(*) - count(ProductCategory) AS ProductCategory,
  count(*) - count(ChannelId) AS ChannelId,
  count(*) - count(Amount) AS Amount,
  count(*) - count(Value) AS Value,
  count(*) - count(TransactionStartTime) AS TransactionStartTime,
  count(*) - count(PricingStrategy) AS PricingStrategy,
  count(*) - count(FraudResult) AS FraudResult
  FROM payment_txns)
SELECT column_name, n_null::BIGINT AS n_null FROM (UNPIVOT d ON COLUMNS(*) INTO NAME column_name VALUE n_null)
