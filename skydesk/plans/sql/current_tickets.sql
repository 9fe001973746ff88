-- uses request_outcomes
SELECT DISTINCT ticket_no, reservation_id, staff_id, issued_at, request_id FROM tickets
UNION ALL
SELECT 'TK' || CAST(reservation_id AS VARCHAR), reservation_id, staff_id, requested_at, request_id
FROM resolved WHERE outcome = 'ISSUED'
