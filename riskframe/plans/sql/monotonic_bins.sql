-- Monotonic bins with their customer counts and bad rates.
SELECT feature, bin_id::INT AS bin_id, lower, upper, n_rows,
       CASE WHEN n_rows > 0 THEN bad / n_rows END AS bad_rate, q::INT AS q
FROM ({monotonic_bin_counts})
