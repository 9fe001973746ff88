WITH tk AS (SELECT DISTINCT * FROM tickets),
res AS (SELECT DISTINCT reservation_id, passenger_id, flight_id FROM reservations)
SELECT t.ticket_no, t.reservation_id, p.passenger_name, f.flight_no, f.departs_at,
       s.staff_name, t.issued_at
FROM tk t
JOIN res r ON r.reservation_id = t.reservation_id
JOIN passengers p ON p.passenger_id = r.passenger_id
JOIN flights f ON f.flight_id = r.flight_id
JOIN staff s ON s.staff_id = t.staff_id
