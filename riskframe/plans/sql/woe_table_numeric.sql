-- Weight of evidence and information value per quantile bin (q = 5) of the numeric features.
WITH lab AS (
{proxy_label}
),
tot AS (SELECT count(*) FILTER (WHERE is_high_risk = 0) AS G, count(*) FILTER (WHERE is_high_risk = 1) AS B FROM lab),
long AS ({labelled_numeric_long}),
e AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges
  FROM long GROUP BY feature),
b AS (SELECT feature, edges, unnest(range(0, greatest(len(edges) - 1, 1))) AS bin_id FROM e),
bb AS (
  SELECT feature, bin_id, edges[bin_id + 1] AS lower,
         CASE WHEN len(edges) = 1 THEN edges[1] ELSE edges[bin_id + 2] END AS upper
  FROM b),
c AS (
  SELECT bb.feature, bb.bin_id, bb.lower, bb.upper, count(l.value)::BIGINT AS count,
         count(l.value) FILTER (WHERE l.is_high_risk = 0)::BIGINT AS good,
         count(l.value) FILTER (WHERE l.is_high_risk = 1)::BIGINT AS bad
  FROM bb LEFT JOIN long l ON l.feature = bb.feature AND l.value <= bb.upper
       AND (l.value > bb.lower OR (bb.bin_id = 0 AND l.value >= bb.lower))
  GROUP BY 1, 2, 3, 4),
k AS (SELECT feature, count(*) AS K FROM c GROUP BY 1),
d AS (
  SELECT c.*, (good + 0.7) / (tot.G + 0.7 * k.K) AS dist_good, (bad + 0.7) / (tot.B + 0.7 * k.K) AS dist_bad
  FROM c JOIN k USING (feature), tot)
SELECT feature, bin_id::INT AS bin_id, lower, upper, count, good, bad, dist_good, dist_bad,
       ln((dist_good + 0.5) / (dist_bad + 0.5)) AS woe,
       (dist_good - dist_bad) * ln((dist_good + 0.5) / (dist_bad + 0.5)) AS iv
FROM d
