-- First ten high-risk customers by CustomerId.
SELECT (row_number() OVER (ORDER BY CustomerId))::INT AS rank, * EXCLUDE (is_high_risk)
FROM ({proxy_label}) WHERE is_high_risk = 1 ORDER BY CustomerId LIMIT 10
