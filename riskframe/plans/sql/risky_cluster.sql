-- The least engaged cluster: highest mean Recency, then lowest TxnCount, GrossVolume and number.
SELECT * FROM ({rfm_centroids}) WHERE n_customers > 0
ORDER BY Recency DESC, TxnCount, GrossVolume, rfm_cluster LIMIT 1
