-- k-means (k = 3) on Recency, TxnCount, GrossVolume z-scores: start from the mean z-scores of
-- three consecutive groups of the sorted distinct triples, then Lloyd passes with centres rounded
-- to 9 decimals (an empty cluster keeps its centre), unrolled 40 times; converged centres stay fixed.
WITH ct AS (
{customer_features}
),
params AS (
  SELECT avg(Recency) AS mr, CASE WHEN stddev_pop(Recency) = 0 THEN 1 ELSE stddev_pop(Recency) END AS sr,
         avg(TxnCount) AS mt, CASE WHEN stddev_pop(TxnCount) = 0 THEN 1 ELSE stddev_pop(TxnCount) END AS st,
         avg(GrossVolume) AS mg, CASE WHEN stddev_pop(GrossVolume) = 0 THEN 1 ELSE stddev_pop(GrossVolume) END AS sg
  FROM ct),
z AS (SELECT CustomerId, (Recency - mr) / sr AS rz, (TxnCount - mt) / st AS tz, (GrossVolume - mg) / sg AS gz FROM ct, params),
tri AS (SELECT DISTINCT Recency, TxnCount, GrossVolume FROM ct),
tg AS (SELECT *, ntile(3) OVER (ORDER BY Recency DESC, TxnCount, GrossVolume) - 1 AS g FROM tri),
c0 AS (
  SELECT max(r) FILTER (WHERE g = 0) AS r0, max(t) FILTER (WHERE g = 0) AS t0, max(v) FILTER (WHERE g = 0) AS g0,
         max(r) FILTER (WHERE g = 1) AS r1, max(t) FILTER (WHERE g = 1) AS t1, max(v) FILTER (WHERE g = 1) AS g1,
         max(r) FILTER (WHERE g = 2) AS r2, max(t) FILTER (WHERE g = 2) AS t2, max(v) FILTER (WHERE g = 2) AS g2
  FROM (SELECT g, avg((Recency - mr) / sr) AS r, avg((TxnCount - mt) / st) AS t, avg((GrossVolume - mg) / sg) AS v
        FROM tg, params GROUP BY g)),
a0 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c0),
n0 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a0 GROUP BY k),
c1 AS (SELECT coalesce((SELECT r FROM n0 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n0 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n0 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n0 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n0 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n0 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n0 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n0 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n0 WHERE k = 2), g2) AS g2 FROM c0),
a1 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c1),
n1 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a1 GROUP BY k),
c2 AS (SELECT coalesce((SELECT r FROM n1 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n1 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n1 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n1 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n1 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n1 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n1 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n1 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n1 WHERE k = 2), g2) AS g2 FROM c1),
a2 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c2),
n2 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a2 GROUP BY k),
c3 AS (SELECT coalesce((SELECT r FROM n2 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n2 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n2 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n2 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n2 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n2 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n2 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n2 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n2 WHERE k = 2), g2) AS g2 FROM c2),
a3 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c3),
n3 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a3 GROUP BY k),
c4 AS (SELECT coalesce((SELECT r FROM n3 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n3 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n3 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n3 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n3 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n3 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n3 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n3 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n3 WHERE k = 2), g2) AS g2 FROM c3),
a4 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c4),
n4 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a4 GROUP BY k),
c5 AS (SELECT coalesce((SELECT r FROM n4 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n4 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n4 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n4 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n4 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n4 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n4 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n4 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n4 WHERE k = 2), g2) AS g2 FROM c4),
a5 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c5),
n5 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a5 GROUP BY k),
c6 AS (SELECT coalesce((SELECT r FROM n5 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n5 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n5 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n5 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n5 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n5 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n5 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n5 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n5 WHERE k = 2), g2) AS g2 FROM c5),
a6 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c6),
n6 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a6 GROUP BY k),
c7 AS (SELECT coalesce((SELECT r FROM n6 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n6 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n6 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n6 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n6 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n6 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n6 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n6 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n6 WHERE k = 2), g2) AS g2 FROM c6),
a7 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c7),
n7 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a7 GROUP BY k),
c8 AS (SELECT coalesce((SELECT r FROM n7 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n7 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n7 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n7 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n7 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n7 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n7 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n7 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n7 WHERE k = 2), g2) AS g2 FROM c7),
a8 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c8),
n8 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a8 GROUP BY k),
c9 AS (SELECT coalesce((SELECT r FROM n8 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n8 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n8 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n8 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n8 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n8 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n8 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n8 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n8 WHERE k = 2), g2) AS g2 FROM c8),
a9 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c9),
n9 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a9 GROUP BY k),
c10 AS (SELECT coalesce((SELECT r FROM n9 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n9 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n9 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n9 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n9 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n9 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n9 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n9 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n9 WHERE k = 2), g2) AS g2 FROM c9),
a10 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c10),
n10 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a10 GROUP BY k),
c11 AS (SELECT coalesce((SELECT r FROM n10 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n10 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n10 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n10 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n10 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n10 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n10 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n10 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n10 WHERE k = 2), g2) AS g2 FROM c10),
a11 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c11),
n11 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a11 GROUP BY k),
c12 AS (SELECT coalesce((SELECT r FROM n11 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n11 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n11 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n11 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n11 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n11 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n11 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n11 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n11 WHERE k = 2), g2) AS g2 FROM c11),
a12 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c12),
n12 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a12 GROUP BY k),
c13 AS (SELECT coalesce((SELECT r FROM n12 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n12 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n12 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n12 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n12 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n12 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n12 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n12 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n12 WHERE k = 2), g2) AS g2 FROM c12),
a13 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c13),
n13 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a13 GROUP BY k),
c14 AS (SELECT coalesce((SELECT r FROM n13 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n13 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n13 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n13 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n13 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n13 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n13 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n13 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n13 WHERE k = 2), g2) AS g2 FROM c13),
a14 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c14),
n14 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a14 GROUP BY k),
c15 AS (SELECT coalesce((SELECT r FROM n14 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n14 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n14 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n14 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n14 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n14 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n14 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n14 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n14 WHERE k = 2), g2) AS g2 FROM c14),
a15 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c15),
n15 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a15 GROUP BY k),
c16 AS (SELECT coalesce((SELECT r FROM n15 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n15 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n15 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n15 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n15 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n15 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n15 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n15 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n15 WHERE k = 2), g2) AS g2 FROM c15),
a16 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c16),
n16 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a16 GROUP BY k),
c17 AS (SELECT coalesce((SELECT r FROM n16 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n16 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n16 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n16 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n16 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n16 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n16 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n16 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n16 WHERE k = 2), g2) AS g2 FROM c16),
a17 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c17),
n17 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a17 GROUP BY k),
c18 AS (SELECT coalesce((SELECT r FROM n17 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n17 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n17 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n17 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n17 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n17 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n17 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n17 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n17 WHERE k = 2), g2) AS g2 FROM c17),
a18 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c18),
n18 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a18 GROUP BY k),
c19 AS (SELECT coalesce((SELECT r FROM n18 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n18 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n18 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n18 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n18 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n18 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n18 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n18 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n18 WHERE k = 2), g2) AS g2 FROM c18),
a19 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c19),
n19 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a19 GROUP BY k),
c20 AS (SELECT coalesce((SELECT r FROM n19 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n19 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n19 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n19 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n19 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n19 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n19 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n19 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n19 WHERE k = 2), g2) AS g2 FROM c19),
a20 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c20),
n20 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a20 GROUP BY k),
c21 AS (SELECT coalesce((SELECT r FROM n20 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n20 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n20 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n20 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n20 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n20 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n20 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n20 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n20 WHERE k = 2), g2) AS g2 FROM c20),
a21 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c21),
n21 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a21 GROUP BY k),
c22 AS (SELECT coalesce((SELECT r FROM n21 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n21 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n21 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n21 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n21 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n21 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n21 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n21 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n21 WHERE k = 2), g2) AS g2 FROM c21),
a22 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c22),
n22 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a22 GROUP BY k),
c23 AS (SELECT coalesce((SELECT r FROM n22 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n22 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n22 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n22 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n22 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n22 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n22 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n22 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n22 WHERE k = 2), g2) AS g2 FROM c22),
a23 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c23),
n23 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a23 GROUP BY k),
c24 AS (SELECT coalesce((SELECT r FROM n23 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n23 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n23 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n23 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n23 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n23 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n23 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n23 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n23 WHERE k = 2), g2) AS g2 FROM c23),
a24 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c24),
n24 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a24 GROUP BY k),
c25 AS (SELECT coalesce((SELECT r FROM n24 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n24 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n24 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n24 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n24 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n24 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n24 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n24 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n24 WHERE k = 2), g2) AS g2 FROM c24),
a25 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c25),
n25 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a25 GROUP BY k),
c26 AS (SELECT coalesce((SELECT r FROM n25 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n25 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n25 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n25 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n25 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n25 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n25 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n25 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n25 WHERE k = 2), g2) AS g2 FROM c25),
a26 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c26),
n26 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a26 GROUP BY k),
c27 AS (SELECT coalesce((SELECT r FROM n26 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n26 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n26 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n26 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n26 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n26 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n26 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n26 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n26 WHERE k = 2), g2) AS g2 FROM c26),
a27 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c27),
n27 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a27 GROUP BY k),
c28 AS (SELECT coalesce((SELECT r FROM n27 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n27 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n27 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n27 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n27 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n27 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n27 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n27 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n27 WHERE k = 2), g2) AS g2 FROM c27),
a28 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c28),
n28 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a28 GROUP BY k),
c29 AS (SELECT coalesce((SELECT r FROM n28 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n28 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n28 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n28 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n28 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n28 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n28 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n28 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n28 WHERE k = 2), g2) AS g2 FROM c28),
a29 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c29),
n29 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a29 GROUP BY k),
c30 AS (SELECT coalesce((SELECT r FROM n29 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n29 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n29 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n29 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n29 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n29 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n29 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n29 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n29 WHERE k = 2), g2) AS g2 FROM c29),
a30 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c30),
n30 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a30 GROUP BY k),
c31 AS (SELECT coalesce((SELECT r FROM n30 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n30 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n30 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n30 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n30 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n30 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n30 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n30 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n30 WHERE k = 2), g2) AS g2 FROM c30),
a31 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c31),
n31 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a31 GROUP BY k),
c32 AS (SELECT coalesce((SELECT r FROM n31 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n31 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n31 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n31 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n31 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n31 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n31 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n31 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n31 WHERE k = 2), g2) AS g2 FROM c31),
a32 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c32),
n32 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a32 GROUP BY k),
c33 AS (SELECT coalesce((SELECT r FROM n32 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n32 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n32 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n32 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n32 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n32 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n32 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n32 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n32 WHERE k = 2), g2) AS g2 FROM c32),
a33 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c33),
n33 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a33 GROUP BY k),
c34 AS (SELECT coalesce((SELECT r FROM n33 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n33 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n33 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n33 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n33 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n33 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n33 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n33 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n33 WHERE k = 2), g2) AS g2 FROM c33),
a34 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c34),
n34 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a34 GROUP BY k),
c35 AS (SELECT coalesce((SELECT r FROM n34 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n34 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n34 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n34 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n34 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n34 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n34 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n34 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n34 WHERE k = 2), g2) AS g2 FROM c34),
a35 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c35),
n35 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a35 GROUP BY k),
c36 AS (SELECT coalesce((SELECT r FROM n35 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n35 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n35 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n35 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n35 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n35 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n35 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n35 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n35 WHERE k = 2), g2) AS g2 FROM c35),
a36 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c36),
n36 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a36 GROUP BY k),
c37 AS (SELECT coalesce((SELECT r FROM n36 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n36 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n36 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n36 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n36 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n36 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n36 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n36 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n36 WHERE k = 2), g2) AS g2 FROM c36),
a37 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c37),
n37 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a37 GROUP BY k),
c38 AS (SELECT coalesce((SELECT r FROM n37 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n37 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n37 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n37 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n37 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n37 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n37 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n37 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n37 WHERE k = 2), g2) AS g2 FROM c37),
a38 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c38),
n38 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a38 GROUP BY k),
c39 AS (SELECT coalesce((SELECT r FROM n38 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n38 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n38 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n38 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n38 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n38 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n38 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n38 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n38 WHERE k = 2), g2) AS g2 FROM c38),
a39 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c39),
n39 AS (SELECT k, round(avg(rz), 9) AS r, round(avg(tz), 9) AS t, round(avg(gz), 9) AS v FROM a39 GROUP BY k),
c40 AS (SELECT coalesce((SELECT r FROM n39 WHERE k = 0), r0) AS r0, coalesce((SELECT t FROM n39 WHERE k = 0), t0) AS t0, coalesce((SELECT v FROM n39 WHERE k = 0), g0) AS g0, coalesce((SELECT r FROM n39 WHERE k = 1), r1) AS r1, coalesce((SELECT t FROM n39 WHERE k = 1), t1) AS t1, coalesce((SELECT v FROM n39 WHERE k = 1), g1) AS g1, coalesce((SELECT r FROM n39 WHERE k = 2), r2) AS r2, coalesce((SELECT t FROM n39 WHERE k = 2), t2) AS t2, coalesce((SELECT v FROM n39 WHERE k = 2), g2) AS g2 FROM c39),
a40 AS (SELECT z.*, CASE WHEN (pow(rz - r2, 2) + pow(tz - t2, 2) + pow(gz - g2, 2)) < least((pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)), (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2))) THEN 2 WHEN (pow(rz - r1, 2) + pow(tz - t1, 2) + pow(gz - g1, 2)) < (pow(rz - r0, 2) + pow(tz - t0, 2) + pow(gz - g0, 2)) THEN 1 ELSE 0 END AS k FROM z, c40)
SELECT CustomerId, k::INT AS rfm_cluster FROM a40
