-- uses request_outcomes
SELECT request_id, reservation_id, staff_id, requested_at, outcome
FROM resolved WHERE outcome <> 'ISSUED'
