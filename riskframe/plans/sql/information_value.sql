-- Total information value per feature: monotonic bins for numeric features, categories for text.
SELECT feature, 'numeric' AS kind, sum(iv) AS iv FROM ({woe_table_monotonic}) GROUP BY 1
UNION ALL
SELECT feature, 'text' AS kind, sum(iv) AS iv FROM ({woe_table_categorical}) GROUP BY 1
