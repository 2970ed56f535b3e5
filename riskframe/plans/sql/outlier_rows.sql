-- Raw rows whose Amount or Value lies beyond the box-plot whiskers.
WITH v AS ({box_values}),
b AS ({box_stats})
SELECT v.TransactionId, v.column_name, v.value,
       CASE WHEN v.value < b.whisker_low THEN 'low' ELSE 'high' END AS side
FROM v JOIN b USING (column_name)
WHERE v.value < b.whisker_low OR v.value > b.whisker_high
