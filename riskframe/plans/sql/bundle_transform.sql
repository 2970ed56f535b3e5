-- The logit preparation fitted on the labelled customers (medians, means and deviations of five
-- features; monotonic and category WoE of eight) applied to every valid scoring request.
WITH lab AS (
{proxy_label}
),
m AS (SELECT quantile_cont(StdTxnValue, 0.5) AS m_StdTxnValue, quantile_cont(NumUniqueProducts, 0.5) AS m_NumUniqueProducts, quantile_cont(NumUniqueCategories, 0.5) AS m_NumUniqueCategories, quantile_cont(NumUniqueChannels, 0.5) AS m_NumUniqueChannels, quantile_cont(PreferredDayOfWeek, 0.5) AS m_PreferredDayOfWeek FROM lab),
i AS (SELECT coalesce(StdTxnValue::DOUBLE, m_StdTxnValue) AS StdTxnValue, coalesce(NumUniqueProducts::DOUBLE, m_NumUniqueProducts) AS NumUniqueProducts, coalesce(NumUniqueCategories::DOUBLE, m_NumUniqueCategories) AS NumUniqueCategories, coalesce(NumUniqueChannels::DOUBLE, m_NumUniqueChannels) AS NumUniqueChannels, coalesce(PreferredDayOfWeek::DOUBLE, m_PreferredDayOfWeek) AS PreferredDayOfWeek FROM lab, m),
s AS (SELECT avg(StdTxnValue) AS a_StdTxnValue, CASE WHEN stddev_pop(StdTxnValue) = 0 OR stddev_pop(StdTxnValue) IS NULL THEN 1 ELSE stddev_pop(StdTxnValue) END AS s_StdTxnValue, avg(NumUniqueProducts) AS a_NumUniqueProducts, CASE WHEN stddev_pop(NumUniqueProducts) = 0 OR stddev_pop(NumUniqueProducts) IS NULL THEN 1 ELSE stddev_pop(NumUniqueProducts) END AS s_NumUniqueProducts, avg(NumUniqueCategories) AS a_NumUniqueCategories, CASE WHEN stddev_pop(NumUniqueCategories) = 0 OR stddev_pop(NumUniqueCategories) IS NULL THEN 1 ELSE stddev_pop(NumUniqueCategories) END AS s_NumUniqueCategories, avg(NumUniqueChannels) AS a_NumUniqueChannels, CASE WHEN stddev_pop(NumUniqueChannels) = 0 OR stddev_pop(NumUniqueChannels) IS NULL THEN 1 ELSE stddev_pop(NumUniqueChannels) END AS s_NumUniqueChannels, avg(PreferredDayOfWeek) AS a_PreferredDayOfWeek, CASE WHEN stddev_pop(PreferredDayOfWeek) = 0 OR stddev_pop(PreferredDayOfWeek) IS NULL THEN 1 ELSE stddev_pop(PreferredDayOfWeek) END AS s_PreferredDayOfWeek FROM i),
dec AS ({request_ingest}),
valid AS (SELECT * FROM dec WHERE is_valid),
wm AS ({woe_table_monotonic}),
wc AS ({woe_table_categorical}),
nl AS (
  SELECT request_id, 'NetSpend' AS feature, NetSpend::DOUBLE AS x FROM valid
  UNION ALL SELECT request_id, 'GrossVolume' AS feature, GrossVolume::DOUBLE AS x FROM valid
  UNION ALL SELECT request_id, 'TxnCount' AS feature, TxnCount::DOUBLE AS x FROM valid
  UNION ALL SELECT request_id, 'AvgTxnValue' AS feature, AvgTxnValue::DOUBLE AS x FROM valid
  UNION ALL SELECT request_id, 'Recency' AS feature, Recency::DOUBLE AS x FROM valid
  UNION ALL SELECT request_id, 'MostCommonPricingStrategy' AS feature, MostCommonPricingStrategy::DOUBLE AS x FROM valid),
tl AS (
  SELECT request_id, 'PreferredProvider' AS feature, PreferredProvider AS s FROM valid
  UNION ALL SELECT request_id, 'PreferredChannel' AS feature, PreferredChannel AS s FROM valid),
w AS (
  SELECT nl.request_id, nl.feature,
         coalesce((SELECT min(wm.woe) FROM wm WHERE wm.feature = nl.feature AND nl.x IS NOT NULL
                     AND (wm.lower IS NULL OR nl.x > wm.lower) AND (wm.upper IS NULL OR nl.x <= wm.upper)), 0.0) AS woe
  FROM nl
  UNION ALL
  SELECT tl.request_id, tl.feature,
         coalesce((SELECT min(wc.woe) FROM wc WHERE wc.feature = tl.feature AND wc.bin = tl.s), 0.0) AS woe
  FROM tl),
p AS (SELECT w.request_id, [coalesce(max(w.woe) FILTER (WHERE w.feature = 'NetSpend'), 0.0), coalesce(max(w.woe) FILTER (WHERE w.feature = 'GrossVolume'), 0.0), coalesce(max(w.woe) FILTER (WHERE w.feature = 'TxnCount'), 0.0), coalesce(max(w.woe) FILTER (WHERE w.feature = 'AvgTxnValue'), 0.0), coalesce(max(w.woe) FILTER (WHERE w.feature = 'Recency'), 0.0), coalesce(max(w.woe) FILTER (WHERE w.feature = 'PreferredProvider'), 0.0), coalesce(max(w.woe) FILTER (WHERE w.feature = 'MostCommonPricingStrategy'), 0.0), coalesce(max(w.woe) FILTER (WHERE w.feature = 'PreferredChannel'), 0.0)] AS woes FROM w GROUP BY w.request_id)
SELECT v.request_id, list_concat([(coalesce(v.StdTxnValue, m.m_StdTxnValue) - s.a_StdTxnValue) / s.s_StdTxnValue, (coalesce(v.NumUniqueProducts, m.m_NumUniqueProducts) - s.a_NumUniqueProducts) / s.s_NumUniqueProducts, (coalesce(v.NumUniqueCategories, m.m_NumUniqueCategories) - s.a_NumUniqueCategories) / s.s_NumUniqueCategories, (coalesce(v.NumUniqueChannels, m.m_NumUniqueChannels) - s.a_NumUniqueChannels) / s.s_NumUniqueChannels, (coalesce(v.PreferredDayOfWeek, m.m_PreferredDayOfWeek) - s.a_PreferredDayOfWeek) / s.s_PreferredDayOfWeek], p.woes)::DOUBLE[] AS features
FROM valid v JOIN p USING (request_id), m, s
