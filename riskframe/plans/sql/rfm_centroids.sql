-- Size and unscaled means of each of the three clusters, empty ones included.
WITH ct AS (
{customer_features}
),
a AS (
{rfm_kmeans}
),
s AS (
  SELECT rfm_cluster, count(*) AS n, avg(Recency) AS Recency, avg(TxnCount) AS TxnCount, avg(GrossVolume) AS GrossVolume
  FROM ct JOIN a USING (CustomerId) GROUP BY 1)
SELECT k.rfm_cluster, coalesce(s.n, 0)::BIGINT AS n_customers, s.Recency::DOUBLE AS Recency,
       s.TxnCount::DOUBLE AS TxnCount, s.GrossVolume::DOUBLE AS GrossVolume
FROM (VALUES (0), (1), (2)) k(rfm_cluster) LEFT JOIN s USING (rfm_cluster)
