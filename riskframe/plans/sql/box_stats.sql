-- Quartiles, whisker ends (most extreme values within 1.5 IQR) and counts beyond them.
WITH v AS ({box_values}),
q AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY 1),
w AS (
  SELECT q.column_name, q1, median, q3, q3 - q1 AS iqr,
         min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM q JOIN v USING (column_name) GROUP BY 1, 2, 3, 4, 5)
SELECT w.column_name, q1, median, q3, iqr, whisker_low, whisker_high,
       count(*) FILTER (WHERE v.value < whisker_low)::BIGINT AS n_low,
       count(*) FILTER (WHERE v.value > whisker_high)::BIGINT AS n_high
FROM w JOIN v USING (column_name) GROUP BY 1, 2, 3, 4, 5, 6, 7
