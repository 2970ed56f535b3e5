-- Categorical customer features with nulls replaced by the most frequent value (ties to the smallest).
WITH ct AS (
{customer_features}
),
md_PreferredProvider AS (SELECT PreferredProvider AS v FROM ct WHERE PreferredProvider IS NOT NULL GROUP BY PreferredProvider ORDER BY count(*) DESC, PreferredProvider LIMIT 1),
md_MostCommonPricingStrategy AS (SELECT MostCommonPricingStrategy AS v FROM ct WHERE MostCommonPricingStrategy IS NOT NULL GROUP BY MostCommonPricingStrategy ORDER BY count(*) DESC, MostCommonPricingStrategy LIMIT 1),
md_PreferredChannel AS (SELECT PreferredChannel AS v FROM ct WHERE PreferredChannel IS NOT NULL GROUP BY PreferredChannel ORDER BY count(*) DESC, PreferredChannel LIMIT 1),
md_PreferredDayOfWeek AS (SELECT PreferredDayOfWeek AS v FROM ct WHERE PreferredDayOfWeek IS NOT NULL GROUP BY PreferredDayOfWeek ORDER BY count(*) DESC, PreferredDayOfWeek LIMIT 1)
SELECT CustomerId, coalesce(PreferredProvider, (SELECT v FROM md_PreferredProvider)) AS PreferredProvider,
       coalesce(MostCommonPricingStrategy, (SELECT v FROM md_MostCommonPricingStrategy)) AS MostCommonPricingStrategy,
       coalesce(PreferredChannel, (SELECT v FROM md_PreferredChannel)) AS PreferredChannel,
       coalesce(PreferredDayOfWeek, (SELECT v FROM md_PreferredDayOfWeek)) AS PreferredDayOfWeek
FROM ct
