-- Weight of evidence (no 0.5 offset) and information value per monotonic bin.
WITH lab AS (
{proxy_label}
),
tot AS (SELECT count(*) FILTER (WHERE is_high_risk = 0) AS G, count(*) FILTER (WHERE is_high_risk = 1) AS B FROM lab),
c AS ({monotonic_bin_counts}),
k AS (SELECT feature, count(*) AS K FROM c GROUP BY 1),
d AS (
  SELECT c.*, (good + 0.7) / (tot.G + 0.7 * k.K) AS dist_good, (bad + 0.7) / (tot.B + 0.7 * k.K) AS dist_bad
  FROM c JOIN k USING (feature), tot)
SELECT feature, bin_id::INT AS bin_id, lower, upper, n_rows AS count, good, bad, dist_good, dist_bad,
       ln(dist_good / dist_bad) AS woe, (dist_good - dist_bad) * ln(dist_good / dist_bad) AS iv
FROM d
