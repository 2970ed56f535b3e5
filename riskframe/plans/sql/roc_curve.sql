-- ROC points per run: cumulative rates at each distinct score (descending), collinear middle
-- points dropped, preceded by the point at +Infinity.
WITH s AS (
  SELECT run_id, probability AS t,
         count(*) FILTER (WHERE is_high_risk = 1) AS pos, count(*) FILTER (WHERE is_high_risk = 0) AS neg
  FROM holdout_scores GROUP BY 1, 2),
tot AS (SELECT run_id, sum(pos) AS P, sum(neg) AS N FROM s GROUP BY 1),
c AS (
  SELECT run_id, t,
         sum(pos) OVER (PARTITION BY run_id ORDER BY t DESC) AS tp,
         sum(neg) OVER (PARTITION BY run_id ORDER BY t DESC) AS fp
  FROM s),
nb AS (
  SELECT *, lag(tp) OVER w AS tp0, lag(fp) OVER w AS fp0, lead(tp) OVER w AS tp2, lead(fp) OVER w AS fp2
  FROM c WINDOW w AS (PARTITION BY run_id ORDER BY t DESC)),
kept AS (
  SELECT * FROM nb
  WHERE tp0 IS NULL OR tp2 IS NULL OR NOT (fp - fp0 = fp2 - fp AND tp - tp0 = tp2 - tp)),
body AS (
  SELECT k.run_id, (row_number() OVER (PARTITION BY k.run_id ORDER BY k.t DESC))::INT AS point,
         k.t::DOUBLE AS threshold,
         CASE WHEN tot.N > 0 THEN k.fp / tot.N END AS fpr,
         CASE WHEN tot.P > 0 THEN k.tp / tot.P END AS tpr
  FROM kept k JOIN tot USING (run_id))
SELECT run_id, 0 AS point, 'Infinity'::DOUBLE AS threshold,
       CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM tot
UNION ALL
SELECT run_id, point, threshold, fpr::DOUBLE, tpr::DOUBLE FROM body
