-- Equal-frequency bins (q = 5) of each numeric feature of the labelled customers: linear quantile
-- edges with equal edges collapsed; bins (lower, upper], the first also holding the minimum.
WITH lab AS (
{proxy_label}
),
long AS ({labelled_numeric_long}),
e AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges
  FROM long GROUP BY feature),
b AS (
  SELECT feature, edges, unnest(range(0, greatest(len(edges) - 1, 1))) AS bin_id FROM e),
bb AS (
  SELECT feature, bin_id, edges[bin_id + 1] AS lower,
         CASE WHEN len(edges) = 1 THEN edges[1] ELSE edges[bin_id + 2] END AS upper
  FROM b)
SELECT bb.feature, bb.bin_id::INT AS bin_id, bb.lower, bb.upper,
       count(l.value)::BIGINT AS n_rows
FROM bb LEFT JOIN long l ON l.feature = bb.feature AND l.value <= bb.upper
     AND (l.value > bb.lower OR (bb.bin_id = 0 AND l.value >= bb.lower))
GROUP BY 1, 2, 3, 4
