-- Most frequent UTC weekday (Monday 0) per customer, ties to the smallest.
WITH u AS (
  {usable_transactions}
),
wd AS (SELECT CustomerId, (isodow(TransactionStartTime) - 1) AS v FROM u WHERE CustomerId IS NOT NULL
       GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, v) = 1)
SELECT CustomerId, v::INT AS PreferredDayOfWeek FROM wd
