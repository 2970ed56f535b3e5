-- Supervised monotonic bins of the numeric features of the labelled customers, with per-bin counts.
-- At most five distinct values: one bin per value. Otherwise the first q from 20 down to 2 whose
-- quantile bins have a bad rate that never falls or never rises over non-empty bins. Outer bins open.
WITH lab AS (
{proxy_label}
),
long AS ({labelled_numeric_long}),
nd AS (SELECT feature, count(DISTINCT value) AS d FROM long GROUP BY 1),
many AS (SELECT long.* FROM long JOIN nd USING (feature) WHERE nd.d > 5),
cand AS (
  SELECT feature, 20 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 19 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.05263157894736842, 0.10526315789473684, 0.15789473684210525, 0.21052631578947367, 0.2631578947368421, 0.3157894736842105, 0.3684210526315789, 0.42105263157894735, 0.47368421052631576, 0.5263157894736842, 0.5789473684210527, 0.631578947368421, 0.6842105263157895, 0.7368421052631579, 0.7894736842105263, 0.8421052631578947, 0.8947368421052632, 0.9473684210526315, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 18 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.05555555555555555, 0.1111111111111111, 0.16666666666666666, 0.2222222222222222, 0.2777777777777778, 0.3333333333333333, 0.3888888888888889, 0.4444444444444444, 0.5, 0.5555555555555556, 0.6111111111111112, 0.6666666666666666, 0.7222222222222222, 0.7777777777777778, 0.8333333333333334, 0.8888888888888888, 0.9444444444444444, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 17 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.058823529411764705, 0.11764705882352941, 0.17647058823529413, 0.23529411764705882, 0.29411764705882354, 0.35294117647058826, 0.4117647058823529, 0.47058823529411764, 0.5294117647058824, 0.5882352941176471, 0.6470588235294118, 0.7058823529411765, 0.7647058823529411, 0.8235294117647058, 0.8823529411764706, 0.9411764705882353, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 16 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.0625, 0.125, 0.1875, 0.25, 0.3125, 0.375, 0.4375, 0.5, 0.5625, 0.625, 0.6875, 0.75, 0.8125, 0.875, 0.9375, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 15 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.06666666666666667, 0.13333333333333333, 0.2, 0.26666666666666666, 0.3333333333333333, 0.4, 0.4666666666666667, 0.5333333333333333, 0.6, 0.6666666666666666, 0.7333333333333333, 0.8, 0.8666666666666667, 0.9333333333333333, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 14 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.07142857142857142, 0.14285714285714285, 0.21428571428571427, 0.2857142857142857, 0.35714285714285715, 0.42857142857142855, 0.5, 0.5714285714285714, 0.6428571428571429, 0.7142857142857143, 0.7857142857142857, 0.8571428571428571, 0.9285714285714286, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 13 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.07692307692307693, 0.15384615384615385, 0.23076923076923078, 0.3076923076923077, 0.38461538461538464, 0.46153846153846156, 0.5384615384615384, 0.6153846153846154, 0.6923076923076923, 0.7692307692307693, 0.8461538461538461, 0.9230769230769231, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 12 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.08333333333333333, 0.16666666666666666, 0.25, 0.3333333333333333, 0.4166666666666667, 0.5, 0.5833333333333334, 0.6666666666666666, 0.75, 0.8333333333333334, 0.9166666666666666, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 11 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.09090909090909091, 0.18181818181818182, 0.2727272727272727, 0.36363636363636365, 0.45454545454545453, 0.5454545454545454, 0.6363636363636364, 0.7272727272727273, 0.8181818181818182, 0.9090909090909091, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 10 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 9 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1111111111111111, 0.2222222222222222, 0.3333333333333333, 0.4444444444444444, 0.5555555555555556, 0.6666666666666666, 0.7777777777777778, 0.8888888888888888, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 8 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 7 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.14285714285714285, 0.2857142857142857, 0.42857142857142855, 0.5714285714285714, 0.7142857142857143, 0.8571428571428571, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 6 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.16666666666666666, 0.3333333333333333, 0.5, 0.6666666666666666, 0.8333333333333334, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 5 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 4 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 3 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.3333333333333333, 0.6666666666666666, 1.0]))) AS edges FROM many GROUP BY feature
  UNION ALL SELECT feature, 2 AS q, list_sort(list_distinct(quantile_cont(value, [0.0, 0.5, 1.0]))) AS edges FROM many GROUP BY feature),
scored AS (
  SELECT c.feature, c.q, len(list_filter(list_slice(c.edges, 2, len(c.edges) - 1), lambda e: e < m.value)) AS bin_id,
         count(*) AS n, count(*) FILTER (WHERE m.is_high_risk = 1) AS bad
  FROM cand c JOIN many m USING (feature) GROUP BY 1, 2, 3),
steps AS (
  SELECT feature, q, bad / n AS rate,
         lag(bad / n) OVER (PARTITION BY feature, q ORDER BY bin_id) AS prev
  FROM scored),
mono AS (
  SELECT feature, q FROM steps GROUP BY 1, 2
  HAVING bool_and(prev IS NULL OR rate >= prev) OR bool_and(prev IS NULL OR rate <= prev) OR q = 2),
chosen AS (SELECT feature, max(q) AS q FROM mono GROUP BY 1),
qbins AS (
  SELECT c.feature, c.q, c.edges, unnest(range(0, greatest(len(c.edges) - 1, 1))) AS bin_id
  FROM cand c JOIN chosen USING (feature, q)),
qb AS (
  SELECT feature, bin_id, q,
         CASE WHEN bin_id = 0 THEN NULL ELSE edges[bin_id + 1] END AS lower,
         CASE WHEN bin_id = greatest(len(edges) - 1, 1) - 1 THEN NULL ELSE edges[bin_id + 2] END AS upper
  FROM qbins),
vals AS (SELECT feature, list_sort(list(DISTINCT value)) AS v FROM long JOIN nd USING (feature) WHERE nd.d <= 5 GROUP BY 1),
pvb AS (
  SELECT feature, unnest(range(0, len(v))) AS bin_id, v FROM vals),
pb AS (
  SELECT feature, bin_id, NULL::INT AS q,
         CASE WHEN bin_id = 0 THEN NULL ELSE v[bin_id] END AS lower,
         CASE WHEN bin_id = len(v) - 1 THEN NULL ELSE v[bin_id + 1] END AS upper
  FROM pvb),
bins AS (SELECT * FROM qb UNION ALL SELECT * FROM pb),
counts AS (
  SELECT b.feature, b.bin_id, b.lower, b.upper, b.q, count(l.value)::BIGINT AS n_rows,
         count(l.value) FILTER (WHERE l.is_high_risk = 0)::BIGINT AS good,
         count(l.value) FILTER (WHERE l.is_high_risk = 1)::BIGINT AS bad
  FROM bins b LEFT JOIN long l ON l.feature = b.feature
       AND (b.lower IS NULL OR l.value > b.lower) AND (b.upper IS NULL OR l.value <= b.upper)
  GROUP BY 1, 2, 3, 4, 5)
SELECT * FROM counts
