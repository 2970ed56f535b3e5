-- Rows, distinct rows (null equal to null) and rows beyond the first copy.
SELECT count(*)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_txns))::BIGINT AS distinct_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_txns)))::BIGINT AS duplicates
FROM payment_txns
