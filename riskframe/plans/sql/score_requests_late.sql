-- Scored requests for each UTC day of receipt, and those received an hour or more after they were sent.
SELECT received_at::DATE AS received_day, count(*) AS n_scored,
       count(*) FILTER (epoch_us(received_at) - epoch_us(sent_at) >= 3600000000) AS n_late
FROM (SELECT DISTINCT request_id, received_at FROM ({score_batch}))
     JOIN (SELECT DISTINCT request_id, sent_at FROM score_requests) USING (request_id)
GROUP BY received_day
