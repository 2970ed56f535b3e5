-- Per-class precision, recall, F1 and support per run, with accuracy, macro and weighted means.
WITH c AS (
  SELECT run_id, count(*) AS n,
         count(*) FILTER (WHERE is_high_risk = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE is_high_risk = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE is_high_risk = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE is_high_risk = 1 AND prediction = 0) AS fn
  FROM holdout_scores GROUP BY run_id),
r AS (
  SELECT run_id, n, tn + fp AS s0, tp + fn AS s1, (tp + tn) / n AS acc,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1
  FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1
  FROM r)
SELECT run_id, '0' AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, acc, n FROM f
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT run_id, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n FROM f
