-- Logit design matrix over the labelled customers: five median-imputed, standardised features,
-- then the eight WoE columns of the WoE encoding.
WITH lab AS (
{proxy_label}
),
m AS (SELECT quantile_cont(StdTxnValue, 0.5) AS m_StdTxnValue, quantile_cont(NumUniqueProducts, 0.5) AS m_NumUniqueProducts, quantile_cont(NumUniqueCategories, 0.5) AS m_NumUniqueCategories, quantile_cont(NumUniqueChannels, 0.5) AS m_NumUniqueChannels, quantile_cont(PreferredDayOfWeek, 0.5) AS m_PreferredDayOfWeek FROM lab),
i AS (SELECT CustomerId, is_high_risk, coalesce(StdTxnValue::DOUBLE, m_StdTxnValue) AS StdTxnValue, coalesce(NumUniqueProducts::DOUBLE, m_NumUniqueProducts) AS NumUniqueProducts, coalesce(NumUniqueCategories::DOUBLE, m_NumUniqueCategories) AS NumUniqueCategories, coalesce(NumUniqueChannels::DOUBLE, m_NumUniqueChannels) AS NumUniqueChannels, coalesce(PreferredDayOfWeek::DOUBLE, m_PreferredDayOfWeek) AS PreferredDayOfWeek FROM lab, m),
s AS (SELECT avg(StdTxnValue) AS a_StdTxnValue, CASE WHEN stddev_pop(StdTxnValue) = 0 OR stddev_pop(StdTxnValue) IS NULL THEN 1 ELSE stddev_pop(StdTxnValue) END AS s_StdTxnValue, avg(NumUniqueProducts) AS a_NumUniqueProducts, CASE WHEN stddev_pop(NumUniqueProducts) = 0 OR stddev_pop(NumUniqueProducts) IS NULL THEN 1 ELSE stddev_pop(NumUniqueProducts) END AS s_NumUniqueProducts, avg(NumUniqueCategories) AS a_NumUniqueCategories, CASE WHEN stddev_pop(NumUniqueCategories) = 0 OR stddev_pop(NumUniqueCategories) IS NULL THEN 1 ELSE stddev_pop(NumUniqueCategories) END AS s_NumUniqueCategories, avg(NumUniqueChannels) AS a_NumUniqueChannels, CASE WHEN stddev_pop(NumUniqueChannels) = 0 OR stddev_pop(NumUniqueChannels) IS NULL THEN 1 ELSE stddev_pop(NumUniqueChannels) END AS s_NumUniqueChannels, avg(PreferredDayOfWeek) AS a_PreferredDayOfWeek, CASE WHEN stddev_pop(PreferredDayOfWeek) = 0 OR stddev_pop(PreferredDayOfWeek) IS NULL THEN 1 ELSE stddev_pop(PreferredDayOfWeek) END AS s_PreferredDayOfWeek FROM i),
z AS (SELECT CustomerId, is_high_risk, [(StdTxnValue - a_StdTxnValue) / s_StdTxnValue, (NumUniqueProducts - a_NumUniqueProducts) / s_NumUniqueProducts, (NumUniqueCategories - a_NumUniqueCategories) / s_NumUniqueCategories, (NumUniqueChannels - a_NumUniqueChannels) / s_NumUniqueChannels, (PreferredDayOfWeek - a_PreferredDayOfWeek) / s_PreferredDayOfWeek] AS num FROM i, s),
we AS ({woe_encode})
SELECT z.CustomerId, z.is_high_risk, list_concat(z.num, [we.NetSpend_woe, we.GrossVolume_woe, we.TxnCount_woe, we.AvgTxnValue_woe, we.Recency_woe, we.PreferredProvider_woe, we.MostCommonPricingStrategy_woe, we.PreferredChannel_woe])::DOUBLE[] AS features
FROM z JOIN we USING (CustomerId)
