-- One indicator per customer and level of each mode-imputed categorical feature.
WITH i AS (
{impute_mode}
),
lv AS (
  SELECT DISTINCT 'PreferredProvider' AS feature, PreferredProvider::VARCHAR AS level FROM i
  UNION ALL SELECT DISTINCT 'MostCommonPricingStrategy' AS feature, MostCommonPricingStrategy::VARCHAR AS level FROM i
  UNION ALL SELECT DISTINCT 'PreferredChannel' AS feature, PreferredChannel::VARCHAR AS level FROM i
  UNION ALL SELECT DISTINCT 'PreferredDayOfWeek' AS feature, PreferredDayOfWeek::VARCHAR AS level FROM i),
long AS (
  SELECT CustomerId, 'PreferredProvider' AS feature, PreferredProvider::VARCHAR AS v FROM i
  UNION ALL SELECT CustomerId, 'MostCommonPricingStrategy', MostCommonPricingStrategy::VARCHAR FROM i
  UNION ALL SELECT CustomerId, 'PreferredChannel', PreferredChannel::VARCHAR FROM i
  UNION ALL SELECT CustomerId, 'PreferredDayOfWeek', PreferredDayOfWeek::VARCHAR FROM i)
SELECT l.CustomerId, l.feature, l.feature || '_' || lv.level AS indicator,
       CASE WHEN l.v = lv.level THEN 1.0 ELSE 0.0 END AS value
FROM long l JOIN lv USING (feature)
