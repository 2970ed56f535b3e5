-- Equal-width histograms: 40 bins for Value, otherwise the smaller of the Sturges and
-- Freedman-Diaconis widths; left-closed bins, the last holding the maximum.
WITH v AS ({numeric_values}),
st AS (
  SELECT column_name, count(*) AS n, min(value) AS mn, max(value) AS mx,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
  FROM v GROUP BY 1),
k AS (
  SELECT *, CASE WHEN mx = mn THEN 1
                 WHEN column_name = 'Value' THEN 40
                 ELSE greatest(1, ceil((mx - mn) / CASE WHEN iqr > 0
                        THEN least((mx - mn) / (log2(n) + 1), 2 * iqr * pow(n, -1.0 / 3))
                        ELSE (mx - mn) / (log2(n) + 1) END)) END::INT AS k,
         CASE WHEN mx = mn THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mx = mn THEN mx + 0.5 ELSE mx END AS hi
  FROM st),
b AS (
  SELECT column_name, k, lo, hi, unnest(range(0, k)) AS bin_id FROM k),
e AS (
  SELECT column_name, bin_id, k, lo + bin_id * ((hi - lo) / k) AS lower,
         CASE WHEN bin_id = k - 1 THEN hi ELSE lo + (bin_id + 1) * ((hi - lo) / k) END AS upper
  FROM b)
SELECT e.column_name, e.bin_id::INT AS bin_id, e.lower, e.upper,
       count(v.value)::BIGINT AS count
FROM e LEFT JOIN v ON v.column_name = e.column_name AND v.value >= e.lower
                   AND (v.value < e.upper OR (e.bin_id = e.k - 1 AND v.value <= e.upper))
GROUP BY 1, 2, 3, 4
