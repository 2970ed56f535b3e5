-- Equal-width bins (k = 5) of each numeric feature of the labelled customers, right-closed, the
-- first edge lowered by 0.1% of the range; a constant feature is first widened by 0.1% each way.
WITH lab AS (
{proxy_label}
),
long AS ({labelled_numeric_long}),
r AS (SELECT feature, min(value) AS mn0, max(value) AS mx0 FROM long GROUP BY feature),
w AS (
  SELECT feature, mn0 = mx0 AS const,
         CASE WHEN mn0 = mx0 THEN mn0 - CASE WHEN mn0 <> 0 THEN 0.001 * abs(mn0) ELSE 0.001 END ELSE mn0 END AS mn,
         CASE WHEN mn0 = mx0 THEN mx0 + CASE WHEN mx0 <> 0 THEN 0.001 * abs(mx0) ELSE 0.001 END ELSE mx0 END AS mx
  FROM r),
b AS (SELECT *, unnest(range(0, 5)) AS bin_id FROM w),
bb AS (
  SELECT feature, bin_id,
         CASE WHEN bin_id = 0 AND NOT const THEN mn - (mx - mn) * 0.001 ELSE mn + bin_id * ((mx - mn) / 5) END AS lower,
         CASE WHEN bin_id = 4 THEN mx ELSE mn + (bin_id + 1) * ((mx - mn) / 5) END AS upper
  FROM b)
SELECT bb.feature, bb.bin_id::INT AS bin_id, bb.lower, bb.upper, count(l.value)::BIGINT AS n_rows
FROM bb LEFT JOIN long l ON l.feature = bb.feature AND l.value > bb.lower AND l.value <= bb.upper
GROUP BY 1, 2, 3, 4
