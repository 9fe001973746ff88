WITH tk AS (SELECT DISTINCT * FROM tickets),
res AS (SELECT DISTINCT reservation_id, passenger_id, flight_id FROM reservations)
SELECT 'ticket_details' AS report_name, (SELECT count(*) FROM tk t
    JOIN res r ON r.reservation_id = t.reservation_id
    JOIN passengers p ON p.passenger_id = r.passenger_id
    JOIN flights f ON f.flight_id = r.flight_id
    JOIN staff s ON s.staff_id = t.staff_id) AS n_rows
UNION ALL SELECT 'pending_reservations', (SELECT count(DISTINCT reservation_id) FROM reservations r
    WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.reservation_id = r.reservation_id))
UNION ALL SELECT 'staff_activity', (SELECT count(*) FROM staff)
UNION ALL SELECT 'flight_summary', (SELECT count(*) FROM flights)
