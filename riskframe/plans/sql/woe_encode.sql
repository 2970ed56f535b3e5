-- WoE encoding fitted on all labelled customers: monotonic bins (offset-free WoE) for the numeric
-- features, categories (WoE with the 0.5 offset) for the text features; null or unseen values give 0.
WITH lab AS (
{proxy_label}
),
wm AS ({woe_table_monotonic}),
wc AS ({woe_table_categorical}),
nl AS (
  SELECT CustomerId, 'NetSpend' AS feature, NetSpend::DOUBLE AS x FROM lab
  UNION ALL SELECT CustomerId, 'GrossVolume' AS feature, GrossVolume::DOUBLE AS x FROM lab
  UNION ALL SELECT CustomerId, 'TxnCount' AS feature, TxnCount::DOUBLE AS x FROM lab
  UNION ALL SELECT CustomerId, 'AvgTxnValue' AS feature, AvgTxnValue::DOUBLE AS x FROM lab
  UNION ALL SELECT CustomerId, 'Recency' AS feature, Recency::DOUBLE AS x FROM lab
  UNION ALL SELECT CustomerId, 'MostCommonPricingStrategy' AS feature, MostCommonPricingStrategy::DOUBLE AS x FROM lab),
tl AS (
  SELECT CustomerId, 'PreferredProvider' AS feature, PreferredProvider AS s FROM lab
  UNION ALL SELECT CustomerId, 'PreferredChannel' AS feature, PreferredChannel AS s FROM lab),
w AS (
  SELECT nl.CustomerId, nl.feature,
         coalesce((SELECT min(wm.woe) FROM wm WHERE wm.feature = nl.feature AND nl.x IS NOT NULL
                     AND (wm.lower IS NULL OR nl.x > wm.lower) AND (wm.upper IS NULL OR nl.x <= wm.upper)), 0.0) AS woe
  FROM nl
  UNION ALL
  SELECT tl.CustomerId, tl.feature,
         coalesce((SELECT min(wc.woe) FROM wc WHERE wc.feature = tl.feature AND wc.bin = tl.s), 0.0) AS woe
  FROM tl)
SELECT lab.CustomerId, lab.StdTxnValue, lab.NumUniqueProducts, lab.NumUniqueCategories, lab.NumUniqueChannels, lab.FraudCount, lab.PreferredHour, lab.PreferredDayOfWeek, lab.is_high_risk,
       coalesce(max(w.woe) FILTER (WHERE w.feature = 'NetSpend'), 0.0) AS NetSpend_woe,
       coalesce(max(w.woe) FILTER (WHERE w.feature = 'GrossVolume'), 0.0) AS GrossVolume_woe,
       coalesce(max(w.woe) FILTER (WHERE w.feature = 'TxnCount'), 0.0) AS TxnCount_woe,
       coalesce(max(w.woe) FILTER (WHERE w.feature = 'AvgTxnValue'), 0.0) AS AvgTxnValue_woe,
       coalesce(max(w.woe) FILTER (WHERE w.feature = 'Recency'), 0.0) AS Recency_woe,
       coalesce(max(w.woe) FILTER (WHERE w.feature = 'PreferredProvider'), 0.0) AS PreferredProvider_woe,
       coalesce(max(w.woe) FILTER (WHERE w.feature = 'MostCommonPricingStrategy'), 0.0) AS MostCommonPricingStrategy_woe,
       coalesce(max(w.woe) FILTER (WHERE w.feature = 'PreferredChannel'), 0.0) AS PreferredChannel_woe
FROM lab JOIN w USING (CustomerId)
GROUP BY lab.CustomerId, lab.StdTxnValue, lab.NumUniqueProducts, lab.NumUniqueCategories, lab.NumUniqueChannels, lab.FraudCount, lab.PreferredHour, lab.PreferredDayOfWeek, lab.is_high_risk
