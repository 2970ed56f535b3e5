SELECT column_name, value FROM (
  UNPIVOT (SELECT CountryCode::DOUBLE AS CountryCode, Amount::DOUBLE AS Amount, Value::DOUBLE AS Value,
                  PricingStrategy::DOUBLE AS PricingStrategy, FraudResult::DOUBLE AS FraudResult
           FROM payment_txns)
  ON CountryCode, Amount, Value, PricingStrategy, FraudResult INTO NAME column_name VALUE value)
WHERE value IS NOT NULL
