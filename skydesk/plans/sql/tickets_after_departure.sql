WITH tk AS (SELECT DISTINCT * FROM tickets),
res AS (SELECT DISTINCT reservation_id, flight_id FROM reservations)
SELECT t.ticket_no, t.reservation_id, r.flight_id, f.departs_at, t.issued_at
FROM tk t JOIN res r ON r.reservation_id = t.reservation_id
JOIN flights f ON f.flight_id = r.flight_id
WHERE t.issued_at > f.departs_at
