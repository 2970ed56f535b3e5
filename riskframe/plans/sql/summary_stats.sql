-- count, mean, sample std, min, linear quartiles and max of each numeric raw column.
WITH v AS ({numeric_values}),
names AS (SELECT * FROM (VALUES ('CountryCode'), ('Amount'), ('Value'), ('PricingStrategy'), ('FraudResult')) t(column_name)),
s AS (
  SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
         quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
         max(value) AS max
  FROM v GROUP BY column_name)
SELECT names.column_name, coalesce(s.count, 0)::BIGINT AS count, s.mean, s.std, s.min, s.p25, s.p50, s.p75, s.max
FROM names LEFT JOIN s USING (column_name)
