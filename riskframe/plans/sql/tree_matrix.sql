-- Tree design matrix over the labelled customers: the nine numeric features median-imputed and
-- standardised (population deviation, 0 read as 1), then one indicator per level of PreferredProvider,
-- MostCommonPricingStrategy, PreferredChannel and PreferredDayOfWeek, levels ascending. The customer
-- table never holds nulls in those four (it has fallbacks), so mode imputation changes nothing here.
WITH lab AS (
{proxy_label}
),
m AS (SELECT quantile_cont(NetSpend, 0.5) AS m_NetSpend, quantile_cont(GrossVolume, 0.5) AS m_GrossVolume, quantile_cont(TxnCount, 0.5) AS m_TxnCount, quantile_cont(AvgTxnValue, 0.5) AS m_AvgTxnValue, quantile_cont(StdTxnValue, 0.5) AS m_StdTxnValue, quantile_cont(NumUniqueProducts, 0.5) AS m_NumUniqueProducts, quantile_cont(NumUniqueCategories, 0.5) AS m_NumUniqueCategories, quantile_cont(NumUniqueChannels, 0.5) AS m_NumUniqueChannels, quantile_cont(Recency, 0.5) AS m_Recency FROM lab),
i AS (SELECT CustomerId, is_high_risk, coalesce(NetSpend::DOUBLE, m_NetSpend) AS NetSpend, coalesce(GrossVolume::DOUBLE, m_GrossVolume) AS GrossVolume, coalesce(TxnCount::DOUBLE, m_TxnCount) AS TxnCount, coalesce(AvgTxnValue::DOUBLE, m_AvgTxnValue) AS AvgTxnValue, coalesce(StdTxnValue::DOUBLE, m_StdTxnValue) AS StdTxnValue, coalesce(NumUniqueProducts::DOUBLE, m_NumUniqueProducts) AS NumUniqueProducts, coalesce(NumUniqueCategories::DOUBLE, m_NumUniqueCategories) AS NumUniqueCategories, coalesce(NumUniqueChannels::DOUBLE, m_NumUniqueChannels) AS NumUniqueChannels, coalesce(Recency::DOUBLE, m_Recency) AS Recency FROM lab, m),
s AS (SELECT avg(NetSpend) AS a_NetSpend, CASE WHEN stddev_pop(NetSpend) = 0 OR stddev_pop(NetSpend) IS NULL THEN 1 ELSE stddev_pop(NetSpend) END AS s_NetSpend, avg(GrossVolume) AS a_GrossVolume, CASE WHEN stddev_pop(GrossVolume) = 0 OR stddev_pop(GrossVolume) IS NULL THEN 1 ELSE stddev_pop(GrossVolume) END AS s_GrossVolume, avg(TxnCount) AS a_TxnCount, CASE WHEN stddev_pop(TxnCount) = 0 OR stddev_pop(TxnCount) IS NULL THEN 1 ELSE stddev_pop(TxnCount) END AS s_TxnCount, avg(AvgTxnValue) AS a_AvgTxnValue, CASE WHEN stddev_pop(AvgTxnValue) = 0 OR stddev_pop(AvgTxnValue) IS NULL THEN 1 ELSE stddev_pop(AvgTxnValue) END AS s_AvgTxnValue, avg(StdTxnValue) AS a_StdTxnValue, CASE WHEN stddev_pop(StdTxnValue) = 0 OR stddev_pop(StdTxnValue) IS NULL THEN 1 ELSE stddev_pop(StdTxnValue) END AS s_StdTxnValue, avg(NumUniqueProducts) AS a_NumUniqueProducts, CASE WHEN stddev_pop(NumUniqueProducts) = 0 OR stddev_pop(NumUniqueProducts) IS NULL THEN 1 ELSE stddev_pop(NumUniqueProducts) END AS s_NumUniqueProducts, avg(NumUniqueCategories) AS a_NumUniqueCategories, CASE WHEN stddev_pop(NumUniqueCategories) = 0 OR stddev_pop(NumUniqueCategories) IS NULL THEN 1 ELSE stddev_pop(NumUniqueCategories) END AS s_NumUniqueCategories, avg(NumUniqueChannels) AS a_NumUniqueChannels, CASE WHEN stddev_pop(NumUniqueChannels) = 0 OR stddev_pop(NumUniqueChannels) IS NULL THEN 1 ELSE stddev_pop(NumUniqueChannels) END AS s_NumUniqueChannels, avg(Recency) AS a_Recency, CASE WHEN stddev_pop(Recency) = 0 OR stddev_pop(Recency) IS NULL THEN 1 ELSE stddev_pop(Recency) END AS s_Recency FROM i),
z AS (SELECT CustomerId, is_high_risk, [(NetSpend - a_NetSpend) / s_NetSpend, (GrossVolume - a_GrossVolume) / s_GrossVolume, (TxnCount - a_TxnCount) / s_TxnCount, (AvgTxnValue - a_AvgTxnValue) / s_AvgTxnValue, (StdTxnValue - a_StdTxnValue) / s_StdTxnValue, (NumUniqueProducts - a_NumUniqueProducts) / s_NumUniqueProducts, (NumUniqueCategories - a_NumUniqueCategories) / s_NumUniqueCategories, (NumUniqueChannels - a_NumUniqueChannels) / s_NumUniqueChannels, (Recency - a_Recency) / s_Recency] AS num FROM i, s),
levels AS (
  SELECT DISTINCT 1 AS f, PreferredProvider AS t, NULL::BIGINT AS n FROM lab
  UNION ALL SELECT DISTINCT 2, NULL, MostCommonPricingStrategy FROM lab
  UNION ALL SELECT DISTINCT 3, PreferredChannel, NULL FROM lab
  UNION ALL SELECT DISTINCT 4, NULL, PreferredDayOfWeek FROM lab),
oh AS (
  SELECT lab.CustomerId,
         list(CASE WHEN (f = 1 AND lab.PreferredProvider = t) OR (f = 2 AND lab.MostCommonPricingStrategy = n)
                     OR (f = 3 AND lab.PreferredChannel = t) OR (f = 4 AND lab.PreferredDayOfWeek = n)
                   THEN 1.0 ELSE 0.0 END ORDER BY f, n, t) AS ind
  FROM lab CROSS JOIN levels GROUP BY lab.CustomerId)
SELECT z.CustomerId, z.is_high_risk, list_concat(z.num, oh.ind)::DOUBLE[] AS features
FROM z JOIN oh USING (CustomerId)
