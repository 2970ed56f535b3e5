-- Column names of the logit and tree design matrices in matrix order.
WITH lab AS (
{proxy_label}
),
logit AS (
  SELECT * FROM (VALUES (0, 'StdTxnValue'), (1, 'NumUniqueProducts'), (2, 'NumUniqueCategories'),
                        (3, 'NumUniqueChannels'), (4, 'PreferredDayOfWeek'), (5, 'NetSpend_woe'),
                        (6, 'GrossVolume_woe'), (7, 'TxnCount_woe'), (8, 'AvgTxnValue_woe'), (9, 'Recency_woe'),
                        (10, 'PreferredProvider_woe'), (11, 'MostCommonPricingStrategy_woe'),
                        (12, 'PreferredChannel_woe')) t(position, name)),
numeric AS (
  SELECT * FROM (VALUES (0, 'NetSpend'), (1, 'GrossVolume'), (2, 'TxnCount'), (3, 'AvgTxnValue'),
                        (4, 'StdTxnValue'), (5, 'NumUniqueProducts'), (6, 'NumUniqueCategories'),
                        (7, 'NumUniqueChannels'), (8, 'Recency')) t(position, name)),
levels AS (
  SELECT DISTINCT 1 AS f, 'PreferredProvider_' || PreferredProvider AS name, PreferredProvider AS t, NULL::BIGINT AS n FROM lab
  UNION ALL SELECT DISTINCT 2, 'MostCommonPricingStrategy_' || MostCommonPricingStrategy, NULL, MostCommonPricingStrategy FROM lab
  UNION ALL SELECT DISTINCT 3, 'PreferredChannel_' || PreferredChannel, PreferredChannel, NULL FROM lab
  UNION ALL SELECT DISTINCT 4, 'PreferredDayOfWeek_' || PreferredDayOfWeek, NULL, PreferredDayOfWeek FROM lab),
onehot AS (
  SELECT (8 + row_number() OVER (ORDER BY f, n, t)) AS position, name FROM levels)
SELECT 'logit' AS matrix, position::INT AS position, name FROM logit
UNION ALL SELECT 'tree', position::INT, name FROM numeric
UNION ALL SELECT 'tree', position::INT, name FROM onehot
