-- Type, non-null count and row count of every raw column, in table order.
WITH nn AS (SELECT
  count(TransactionId) AS TransactionId,
  count(BatchId) AS BatchId,
  count(AccountId) AS AccountId,
  count(SubscriptionId) AS SubscriptionId,
  count(CustomerId) AS CustomerId,
  count(CurrencyCode) AS CurrencyCode,
  count(CountryCode) AS CountryCode,
  count(ProviderId) AS ProviderId,
  count(ProductId) AS ProductId,
  count(ProductCategory) AS ProductCategory,
  count(ChannelId) AS ChannelId,
  count(Amount) AS Amount,
  count(Value) AS Value,
  count(TransactionStartTime) AS TransactionStartTime,
  count(PricingStrategy) AS PricingStrategy,
  count(FraudResult) AS FraudResult
  FROM payment_txns),
u AS (UNPIVOT nn ON COLUMNS(*) INTO NAME column_name VALUE non_null),
t AS (SELECT column_name, (ordinal_position - 1)::INT AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS data_type
       FROM information_schema.columns WHERE table_name = 'payment_txns')
SELECT t.column_name, t.position, t.data_type, u.non_null::BIGINT AS non_null,
       (SELECT count(*) FROM payment_txns)::BIGINT AS rows
FROM t JOIN u USING (column_name)
