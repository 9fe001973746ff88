-- uses request_outcomes
SELECT 'TK' || CAST(reservation_id AS VARCHAR) AS ticket_no, reservation_id, staff_id,
       requested_at AS issued_at, request_id
FROM resolved WHERE outcome = 'ISSUED'
