-- Pearson correlation of each ordered pair of columns over rows where both are non-null.
WITH cols AS (SELECT * FROM (VALUES ('Amount'), ('Value'), ('PricingStrategy'), ('FraudResult')) t(c)),
pairs AS (SELECT a.c AS col_a, b.c AS col_b FROM cols a, cols b),
r AS (SELECT Amount::DOUBLE AS Amount, Value::DOUBLE AS Value, PricingStrategy::DOUBLE AS PricingStrategy,
             FraudResult::DOUBLE AS FraudResult FROM payment_txns),
long AS (
  SELECT p.col_a, p.col_b,
         CASE p.col_a WHEN 'Amount' THEN r.Amount WHEN 'Value' THEN r.Value
                      WHEN 'PricingStrategy' THEN r.PricingStrategy ELSE r.FraudResult END AS x,
         CASE p.col_b WHEN 'Amount' THEN r.Amount WHEN 'Value' THEN r.Value
                      WHEN 'PricingStrategy' THEN r.PricingStrategy ELSE r.FraudResult END AS y
  FROM pairs p, r),
s AS (
  SELECT col_a, col_b, regr_count(y, x) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy
  FROM long GROUP BY 1, 2)
SELECT col_a, col_b,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS corr
FROM s
