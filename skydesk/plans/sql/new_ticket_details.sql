-- uses request_outcomes
, res_rows AS (SELECT DISTINCT reservation_id, passenger_id, flight_id FROM reservations)
SELECT 'TK' || CAST(q.reservation_id AS VARCHAR) AS ticket_no, q.reservation_id,
       p.passenger_name, f.flight_no, f.departs_at, s.staff_name, q.requested_at AS issued_at
FROM resolved q
JOIN res_rows r ON r.reservation_id = q.reservation_id
JOIN passengers p ON p.passenger_id = r.passenger_id
JOIN flights f ON f.flight_id = r.flight_id
JOIN staff s ON s.staff_id = q.staff_id
WHERE q.outcome = 'ISSUED'
