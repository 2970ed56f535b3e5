-- Non-intercept terms of the highest model version with exp(coefficient), largest coefficient first.
WITH t AS (SELECT DISTINCT * FROM risk_model_terms),
cur AS (SELECT * FROM t WHERE model_version = (SELECT max(model_version) FROM t) AND kind <> 'intercept')
SELECT term, coefficient, round(exp(coefficient), 4) AS odds_ratio,
       (row_number() OVER (ORDER BY coefficient DESC, position))::INT AS rank
FROM cur
