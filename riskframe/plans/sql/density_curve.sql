-- Gaussian kernel density on 200 points per series, bandwidth = sample std * n^(-1/5).
WITH base AS ({numeric_values}),
v AS (
  SELECT column_name AS series, value FROM base
  UNION ALL SELECT 'Amount_positive', value FROM base WHERE column_name = 'Amount' AND value > 0
  UNION ALL SELECT 'Amount_negative', value FROM base WHERE column_name = 'Amount' AND value < 0),
st AS (
  SELECT series, count(*) AS n, stddev_samp(value) * pow(count(*), -0.2) AS h, min(value) AS mn, max(value) AS mx
  FROM v GROUP BY 1 HAVING count(*) >= 2 AND stddev_samp(value) > 0),
g AS (
  SELECT series, n, h, i AS point,
         CASE WHEN i = 199 THEN mx ELSE mn + i * ((mx - mn) / 199) END AS x
  FROM (SELECT *, unnest(range(0, 200)) AS i FROM st))
SELECT g.series, g.point::INT AS point, g.x,
       sum(exp(-((g.x - v.value) / g.h) * ((g.x - v.value) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (series)
GROUP BY g.series, g.point, g.x, g.n, g.h
