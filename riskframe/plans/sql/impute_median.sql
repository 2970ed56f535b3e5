-- Numeric customer features with nulls replaced by the feature's median.
WITH ct AS (
{customer_features}
),
m AS (SELECT quantile_cont(NetSpend, 0.5) AS m_NetSpend,
       quantile_cont(GrossVolume, 0.5) AS m_GrossVolume,
       quantile_cont(TxnCount, 0.5) AS m_TxnCount,
       quantile_cont(AvgTxnValue, 0.5) AS m_AvgTxnValue,
       quantile_cont(StdTxnValue, 0.5) AS m_StdTxnValue,
       quantile_cont(NumUniqueProducts, 0.5) AS m_NumUniqueProducts,
       quantile_cont(NumUniqueCategories, 0.5) AS m_NumUniqueCategories,
       quantile_cont(NumUniqueChannels, 0.5) AS m_NumUniqueChannels,
       quantile_cont(Recency, 0.5) AS m_Recency FROM ct)
SELECT CustomerId, coalesce(NetSpend::DOUBLE, m_NetSpend) AS NetSpend,
       coalesce(GrossVolume::DOUBLE, m_GrossVolume) AS GrossVolume,
       coalesce(TxnCount::DOUBLE, m_TxnCount) AS TxnCount,
       coalesce(AvgTxnValue::DOUBLE, m_AvgTxnValue) AS AvgTxnValue,
       coalesce(StdTxnValue::DOUBLE, m_StdTxnValue) AS StdTxnValue,
       coalesce(NumUniqueProducts::DOUBLE, m_NumUniqueProducts) AS NumUniqueProducts,
       coalesce(NumUniqueCategories::DOUBLE, m_NumUniqueCategories) AS NumUniqueCategories,
       coalesce(NumUniqueChannels::DOUBLE, m_NumUniqueChannels) AS NumUniqueChannels,
       coalesce(Recency::DOUBLE, m_Recency) AS Recency
FROM ct, m
