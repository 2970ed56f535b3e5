-- Recency, TxnCount and GrossVolume as z-scores over all customers (population deviation, 0 read as 1).
WITH ct AS (
{customer_features}
),
params AS (
  SELECT avg(Recency) AS mr, CASE WHEN stddev_pop(Recency) = 0 THEN 1 ELSE stddev_pop(Recency) END AS sr,
         avg(TxnCount) AS mt, CASE WHEN stddev_pop(TxnCount) = 0 THEN 1 ELSE stddev_pop(TxnCount) END AS st,
         avg(GrossVolume) AS mg, CASE WHEN stddev_pop(GrossVolume) = 0 THEN 1 ELSE stddev_pop(GrossVolume) END AS sg
  FROM ct)
SELECT CustomerId, (Recency - mr) / sr AS Recency_z, (TxnCount - mt) / st AS TxnCount_z,
       (GrossVolume - mg) / sg AS GrossVolume_z
FROM ct, params
