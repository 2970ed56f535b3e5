-- Median-imputed numeric features centred and divided by their population deviation (0 read as 1).
WITH i AS (
{impute_median}
),
s AS (SELECT avg(NetSpend) AS a_NetSpend, CASE WHEN stddev_pop(NetSpend) = 0 OR stddev_pop(NetSpend) IS NULL THEN 1 ELSE stddev_pop(NetSpend) END AS s_NetSpend,
       avg(GrossVolume) AS a_GrossVolume, CASE WHEN stddev_pop(GrossVolume) = 0 OR stddev_pop(GrossVolume) IS NULL THEN 1 ELSE stddev_pop(GrossVolume) END AS s_GrossVolume,
       avg(TxnCount) AS a_TxnCount, CASE WHEN stddev_pop(TxnCount) = 0 OR stddev_pop(TxnCount) IS NULL THEN 1 ELSE stddev_pop(TxnCount) END AS s_TxnCount,
       avg(AvgTxnValue) AS a_AvgTxnValue, CASE WHEN stddev_pop(AvgTxnValue) = 0 OR stddev_pop(AvgTxnValue) IS NULL THEN 1 ELSE stddev_pop(AvgTxnValue) END AS s_AvgTxnValue,
       avg(StdTxnValue) AS a_StdTxnValue, CASE WHEN stddev_pop(StdTxnValue) = 0 OR stddev_pop(StdTxnValue) IS NULL THEN 1 ELSE stddev_pop(StdTxnValue) END AS s_StdTxnValue,
       avg(NumUniqueProducts) AS a_NumUniqueProducts, CASE WHEN stddev_pop(NumUniqueProducts) = 0 OR stddev_pop(NumUniqueProducts) IS NULL THEN 1 ELSE stddev_pop(NumUniqueProducts) END AS s_NumUniqueProducts,
       avg(NumUniqueCategories) AS a_NumUniqueCategories, CASE WHEN stddev_pop(NumUniqueCategories) = 0 OR stddev_pop(NumUniqueCategories) IS NULL THEN 1 ELSE stddev_pop(NumUniqueCategories) END AS s_NumUniqueCategories,
       avg(NumUniqueChannels) AS a_NumUniqueChannels, CASE WHEN stddev_pop(NumUniqueChannels) = 0 OR stddev_pop(NumUniqueChannels) IS NULL THEN 1 ELSE stddev_pop(NumUniqueChannels) END AS s_NumUniqueChannels,
       avg(Recency) AS a_Recency, CASE WHEN stddev_pop(Recency) = 0 OR stddev_pop(Recency) IS NULL THEN 1 ELSE stddev_pop(Recency) END AS s_Recency FROM i)
SELECT CustomerId, (NetSpend - a_NetSpend) / s_NetSpend AS NetSpend,
       (GrossVolume - a_GrossVolume) / s_GrossVolume AS GrossVolume,
       (TxnCount - a_TxnCount) / s_TxnCount AS TxnCount,
       (AvgTxnValue - a_AvgTxnValue) / s_AvgTxnValue AS AvgTxnValue,
       (StdTxnValue - a_StdTxnValue) / s_StdTxnValue AS StdTxnValue,
       (NumUniqueProducts - a_NumUniqueProducts) / s_NumUniqueProducts AS NumUniqueProducts,
       (NumUniqueCategories - a_NumUniqueCategories) / s_NumUniqueCategories AS NumUniqueCategories,
       (NumUniqueChannels - a_NumUniqueChannels) / s_NumUniqueChannels AS NumUniqueChannels,
       (Recency - a_Recency) / s_Recency AS Recency
FROM i, s
