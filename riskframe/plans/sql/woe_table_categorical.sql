-- Weight of evidence and information value per category of the text features (smoothing 0.7,
-- offset 0.5); G and B count all labelled customers.
WITH lab AS (
{proxy_label}
),
tot AS (SELECT count(*) FILTER (WHERE is_high_risk = 0) AS G, count(*) FILTER (WHERE is_high_risk = 1) AS B FROM lab),
long AS (
  SELECT 'PreferredProvider' AS feature, PreferredProvider AS bin, is_high_risk FROM lab WHERE PreferredProvider IS NOT NULL
  UNION ALL SELECT 'PreferredChannel', PreferredChannel, is_high_risk FROM lab WHERE PreferredChannel IS NOT NULL),
c AS (
  SELECT feature, bin, count(*)::BIGINT AS count, count(*) FILTER (WHERE is_high_risk = 0)::BIGINT AS good,
         count(*) FILTER (WHERE is_high_risk = 1)::BIGINT AS bad
  FROM long GROUP BY 1, 2),
k AS (SELECT feature, count(*) AS K FROM c GROUP BY 1),
d AS (
  SELECT c.*, (good + 0.7) / (tot.G + 0.7 * k.K) AS dist_good, (bad + 0.7) / (tot.B + 0.7 * k.K) AS dist_bad
  FROM c JOIN k USING (feature), tot)
SELECT feature, bin, count, good, bad, dist_good, dist_bad,
       ln((dist_good + 0.5) / (dist_bad + 0.5)) AS woe,
       (dist_good - dist_bad) * ln((dist_good + 0.5) / (dist_bad + 0.5)) AS iv
FROM d
