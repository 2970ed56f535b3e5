-- 100-bin histograms of positive and of negative amounts, each over its own range.
WITH v AS (
  SELECT CASE WHEN Amount > 0 THEN 'positive' ELSE 'negative' END AS sign, Amount AS value
  FROM payment_txns WHERE Amount <> 0),
k AS (
  SELECT sign, 100 AS k,
         CASE WHEN max(value) = min(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN max(value) = min(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v GROUP BY 1),
b AS (SELECT sign, k, lo, hi, unnest(range(0, k)) AS bin_id FROM k),
e AS (
  SELECT sign, bin_id, k, lo + bin_id * ((hi - lo) / k) AS lower,
         CASE WHEN bin_id = k - 1 THEN hi ELSE lo + (bin_id + 1) * ((hi - lo) / k) END AS upper
  FROM b)
SELECT e.sign, e.bin_id::INT AS bin_id, e.lower, e.upper, count(v.value)::BIGINT AS count
FROM e LEFT JOIN v ON v.sign = e.sign AND v.value >= e.lower
                   AND (v.value < e.upper OR (e.bin_id = e.k - 1 AND v.value <= e.upper))
GROUP BY 1, 2, 3, 4
