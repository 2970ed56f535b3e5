-- The clean transaction table: usable rows, one per TransactionId, time parsed as UTC.
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, ProviderId,
       ProductId, ProductCategory, ChannelId, Amount, Value, TransactionStartTime, PricingStrategy, FraudResult
FROM ({usable_transactions})
