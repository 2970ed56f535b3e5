SELECT TransactionId, column_name, value FROM (
  UNPIVOT (SELECT TransactionId, Amount::DOUBLE AS Amount, Value::DOUBLE AS Value FROM payment_txns)
  ON Amount, Value INTO NAME column_name VALUE value)
WHERE value IS NOT NULL
