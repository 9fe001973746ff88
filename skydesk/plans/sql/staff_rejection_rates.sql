-- uses request_outcomes
SELECT r.staff_id, count(*) AS n_requests,
       count(*) FILTER (WHERE r.outcome <> 'ISSUED') AS n_rejected,
       CAST(count(*) FILTER (WHERE r.outcome <> 'ISSUED') AS DOUBLE) / count(*) AS rejected_share
FROM resolved r
WHERE r.staff_id IN (SELECT staff_id FROM staff)
GROUP BY r.staff_id
