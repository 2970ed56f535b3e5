-- Metrics of every run over the customers scored by all runs, ranked by ROC AUC.
WITH common AS (
  SELECT CustomerId FROM holdout_scores GROUP BY CustomerId
  HAVING count(DISTINCT run_id) = (SELECT count(DISTINCT run_id) FROM holdout_scores)),
h AS (SELECT * FROM holdout_scores WHERE CustomerId IN (SELECT CustomerId FROM common)),
c AS (
  SELECT run_id, any_value(model_name) AS model_name, count(*)::BIGINT AS n,
         count(*) FILTER (WHERE is_high_risk = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE is_high_risk = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE is_high_risk = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE is_high_risk = 1 AND prediction = 0) AS fn
  FROM h GROUP BY run_id),
m AS (
  SELECT *, (tp + tn) / n AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rec
  FROM c),
auc AS (
  SELECT p.run_id,
         avg(CASE WHEN p.probability > n.probability THEN 1.0
                  WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM h p JOIN h n ON p.run_id = n.run_id AND p.is_high_risk = 1 AND n.is_high_risk = 0
  GROUP BY p.run_id),
j AS (
  SELECT run_id, model_name, n, accuracy::DOUBLE AS accuracy, prec::DOUBLE AS precision, rec::DOUBLE AS recall,
         (CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END)::DOUBLE AS f1,
         auc.roc_auc::DOUBLE AS roc_auc
  FROM m LEFT JOIN auc USING (run_id))
SELECT *, (row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, run_id))::INT AS rank FROM j
