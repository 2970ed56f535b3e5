-- Customer table with is_high_risk = 1 for members of the least engaged cluster.
WITH ct AS (
{customer_features}
),
a AS (
{rfm_kmeans}
),
r AS (
{risky_cluster}
)
SELECT ct.*, (a.rfm_cluster = (SELECT rfm_cluster FROM r))::INT AS is_high_risk
FROM ct JOIN a USING (CustomerId)
