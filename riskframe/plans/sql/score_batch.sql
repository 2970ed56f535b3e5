-- Valid requests scored with the highest saved model version: sum of coefficient times term value,
-- logistic probability, class 1 at probability 0.5 or more.
WITH dec AS (
{request_ingest}
),
valid AS (SELECT * FROM dec WHERE is_valid),
keys AS (SELECT request_id FROM valid),
inputs AS (
  SELECT request_id, 'NetSpend' AS feature, NetSpend::DOUBLE AS x, NULL::VARCHAR AS s FROM valid
  UNION ALL SELECT request_id, 'GrossVolume' AS feature, GrossVolume::DOUBLE AS x, NULL::VARCHAR AS s FROM valid
  UNION ALL SELECT request_id, 'TxnCount' AS feature, TxnCount::DOUBLE AS x, NULL::VARCHAR AS s FROM valid
  UNION ALL SELECT request_id, 'AvgTxnValue' AS feature, AvgTxnValue::DOUBLE AS x, NULL::VARCHAR AS s FROM valid
  UNION ALL SELECT request_id, 'StdTxnValue' AS feature, StdTxnValue::DOUBLE AS x, NULL::VARCHAR AS s FROM valid
  UNION ALL SELECT request_id, 'NumUniqueProducts' AS feature, NumUniqueProducts::DOUBLE AS x, NULL::VARCHAR AS s FROM valid
  UNION ALL SELECT request_id, 'NumUniqueCategories' AS feature, NumUniqueCategories::DOUBLE AS x, NULL::VARCHAR AS s FROM valid
  UNION ALL SELECT request_id, 'NumUniqueChannels' AS feature, NumUniqueChannels::DOUBLE AS x, NULL::VARCHAR AS s FROM valid
  UNION ALL SELECT request_id, 'PreferredProvider' AS feature, NULL::DOUBLE AS x, PreferredProvider AS s FROM valid
  UNION ALL SELECT request_id, 'MostCommonPricingStrategy' AS feature, MostCommonPricingStrategy::DOUBLE AS x, NULL::VARCHAR AS s FROM valid
  UNION ALL SELECT request_id, 'PreferredChannel' AS feature, NULL::DOUBLE AS x, PreferredChannel AS s FROM valid
  UNION ALL SELECT request_id, 'Recency' AS feature, Recency::DOUBLE AS x, NULL::VARCHAR AS s FROM valid
  UNION ALL SELECT request_id, 'PreferredDayOfWeek' AS feature, PreferredDayOfWeek::DOUBLE AS x, NULL::VARCHAR AS s FROM valid),
cur AS (SELECT max(model_version) AS v FROM risk_model_terms),
terms AS (SELECT DISTINCT t.* FROM risk_model_terms t, cur WHERE t.model_version = cur.v),
bins AS (SELECT DISTINCT b.* FROM risk_model_bins b, cur WHERE b.model_version = cur.v),
vals AS (
  SELECT k.request_id, t.position, t.coefficient,
         CASE t.kind
           WHEN 'intercept' THEN 1.0
           WHEN 'scaled' THEN (coalesce(i.x, t.impute_value) - t.mean) / CASE WHEN t.std = 0 OR t.std IS NULL THEN 1.0 ELSE t.std END
           ELSE coalesce((SELECT min_by(b.woe, b.bin_id) FROM bins b
                          WHERE b.feature = t.feature
                            AND ((b.category IS NOT NULL AND b.category = i.s)
                                 OR (b.category IS NULL AND i.x IS NOT NULL
                                     AND (b.lower IS NULL OR i.x > b.lower) AND (b.upper IS NULL OR i.x <= b.upper)))), 0.0)
         END AS v
  FROM keys k CROSS JOIN terms t
       LEFT JOIN inputs i ON i.request_id = k.request_id AND i.feature = t.feature),
scored AS (SELECT request_id, sum(coefficient * v) AS score FROM vals GROUP BY request_id)
SELECT s.request_id, d.customer_ref, d.received_at, (SELECT v FROM cur)::BIGINT AS model_version, s.score,
       1 / (1 + exp(-s.score)) AS probability, (CASE WHEN 1 / (1 + exp(-s.score)) >= 0.5 THEN 1 ELSE 0 END)::INT AS prediction
FROM scored s JOIN valid d USING (request_id)
