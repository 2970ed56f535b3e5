SELECT * FROM (
  SELECT CustomerId, 'NetSpend' AS feature, NetSpend::DOUBLE AS value, is_high_risk FROM lab WHERE NetSpend IS NOT NULL
  UNION ALL SELECT CustomerId, 'GrossVolume' AS feature, GrossVolume::DOUBLE AS value, is_high_risk FROM lab WHERE GrossVolume IS NOT NULL
  UNION ALL SELECT CustomerId, 'TxnCount' AS feature, TxnCount::DOUBLE AS value, is_high_risk FROM lab WHERE TxnCount IS NOT NULL
  UNION ALL SELECT CustomerId, 'AvgTxnValue' AS feature, AvgTxnValue::DOUBLE AS value, is_high_risk FROM lab WHERE AvgTxnValue IS NOT NULL
  UNION ALL SELECT CustomerId, 'StdTxnValue' AS feature, StdTxnValue::DOUBLE AS value, is_high_risk FROM lab WHERE StdTxnValue IS NOT NULL
  UNION ALL SELECT CustomerId, 'NumUniqueProducts' AS feature, NumUniqueProducts::DOUBLE AS value, is_high_risk FROM lab WHERE NumUniqueProducts IS NOT NULL
  UNION ALL SELECT CustomerId, 'NumUniqueCategories' AS feature, NumUniqueCategories::DOUBLE AS value, is_high_risk FROM lab WHERE NumUniqueCategories IS NOT NULL
  UNION ALL SELECT CustomerId, 'NumUniqueChannels' AS feature, NumUniqueChannels::DOUBLE AS value, is_high_risk FROM lab WHERE NumUniqueChannels IS NOT NULL
  UNION ALL SELECT CustomerId, 'FraudCount' AS feature, FraudCount::DOUBLE AS value, is_high_risk FROM lab WHERE FraudCount IS NOT NULL
  UNION ALL SELECT CustomerId, 'PreferredHour' AS feature, PreferredHour::DOUBLE AS value, is_high_risk FROM lab WHERE PreferredHour IS NOT NULL
  UNION ALL SELECT CustomerId, 'MostCommonPricingStrategy' AS feature, MostCommonPricingStrategy::DOUBLE AS value, is_high_risk FROM lab WHERE MostCommonPricingStrategy IS NOT NULL
  UNION ALL SELECT CustomerId, 'Recency' AS feature, Recency::DOUBLE AS value, is_high_risk FROM lab WHERE Recency IS NOT NULL
  UNION ALL SELECT CustomerId, 'PreferredDayOfWeek' AS feature, PreferredDayOfWeek::DOUBLE AS value, is_high_risk FROM lab WHERE PreferredDayOfWeek IS NOT NULL)
