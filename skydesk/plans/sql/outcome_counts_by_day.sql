-- uses request_outcomes
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_date, outcome,
       count(*) AS n_requests
FROM resolved GROUP BY 1, 2
