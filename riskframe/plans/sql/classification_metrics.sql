-- Confusion-matrix metrics and ROC AUC per logged run, class 1 positive.
WITH c AS (
  SELECT run_id, any_value(model_name) AS model_name, count(*)::BIGINT AS n,
         count(*) FILTER (WHERE is_high_risk = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE is_high_risk = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE is_high_risk = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE is_high_risk = 1 AND prediction = 0) AS fn
  FROM holdout_scores GROUP BY run_id),
m AS (
  SELECT *, (tp + tn) / n AS accuracy,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rec
  FROM c),
auc AS ({roc_auc})
SELECT run_id, model_name, n, accuracy::DOUBLE AS accuracy, prec::DOUBLE AS precision, rec::DOUBLE AS recall,
       (CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END)::DOUBLE AS f1,
       auc.roc_auc
FROM m LEFT JOIN auc USING (run_id)
