-- uses request_outcomes
SELECT staff_id, time_bucket(INTERVAL 1 HOUR, requested_at) AS hour_start,
       count(*) AS n_requests,
       count(*) FILTER (WHERE outcome = 'ISSUED') AS n_issued,
       CAST(count(*) FILTER (WHERE outcome = 'ISSUED') AS DOUBLE) / count(*) AS issued_share
FROM resolved WHERE requested_at IS NOT NULL
GROUP BY staff_id, hour_start
