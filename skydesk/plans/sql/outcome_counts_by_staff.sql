-- uses request_outcomes
SELECT staff_id, outcome, count(*) AS n_requests FROM resolved GROUP BY staff_id, outcome
