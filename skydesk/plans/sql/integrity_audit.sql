WITH checks AS (
  SELECT 'staff' AS table_name, 'unique:staff_id' AS check_name,
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM staff GROUP BY staff_id HAVING count(*) > 1)) AS n
  UNION ALL SELECT 'staff', 'not_null:staff_id', (SELECT count(*) FROM staff WHERE staff_id IS NULL)
  UNION ALL SELECT 'staff', 'not_null:staff_name', (SELECT count(*) FROM staff WHERE staff_name IS NULL)
  UNION ALL SELECT 'flights', 'unique:flight_id',
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM flights GROUP BY flight_id HAVING count(*) > 1))
  UNION ALL SELECT 'flights', 'not_null:flight_id', (SELECT count(*) FROM flights WHERE flight_id IS NULL)
  UNION ALL SELECT 'flights', 'not_null:flight_no', (SELECT count(*) FROM flights WHERE flight_no IS NULL)
  UNION ALL SELECT 'flights', 'not_null:departs_at', (SELECT count(*) FROM flights WHERE departs_at IS NULL)
  UNION ALL SELECT 'passengers', 'unique:passenger_id',
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM passengers GROUP BY passenger_id HAVING count(*) > 1))
  UNION ALL SELECT 'passengers', 'not_null:passenger_id', (SELECT count(*) FROM passengers WHERE passenger_id IS NULL)
  UNION ALL SELECT 'passengers', 'not_null:passenger_name', (SELECT count(*) FROM passengers WHERE passenger_name IS NULL)
  UNION ALL SELECT 'reservations', 'unique:reservation_id',
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM reservations GROUP BY reservation_id HAVING count(*) > 1))
  UNION ALL SELECT 'reservations', 'not_null:reservation_id', (SELECT count(*) FROM reservations WHERE reservation_id IS NULL)
  UNION ALL SELECT 'reservations', 'not_null:passenger_id', (SELECT count(*) FROM reservations WHERE passenger_id IS NULL)
  UNION ALL SELECT 'reservations', 'not_null:flight_id', (SELECT count(*) FROM reservations WHERE flight_id IS NULL)
  UNION ALL SELECT 'reservations', 'not_null:reserved_at', (SELECT count(*) FROM reservations WHERE reserved_at IS NULL)
  UNION ALL SELECT 'reservations', 'not_null:status', (SELECT count(*) FROM reservations WHERE status IS NULL)
  UNION ALL SELECT 'reservations', 'valid:status',
    (SELECT count(*) FROM reservations WHERE status IS NOT NULL AND status NOT IN ('RESERVED', 'TICKETED'))
  UNION ALL SELECT 'reservations', 'refers:passenger_id', (SELECT count(*) FROM reservations r
    WHERE passenger_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = r.passenger_id))
  UNION ALL SELECT 'reservations', 'refers:flight_id', (SELECT count(*) FROM reservations r
    WHERE flight_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = r.flight_id))
  UNION ALL SELECT 'tickets', 'unique:ticket_no',
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM tickets GROUP BY ticket_no HAVING count(*) > 1))
  UNION ALL SELECT 'tickets', 'not_null:ticket_no', (SELECT count(*) FROM tickets WHERE ticket_no IS NULL)
  UNION ALL SELECT 'tickets', 'not_null:reservation_id', (SELECT count(*) FROM tickets WHERE reservation_id IS NULL)
  UNION ALL SELECT 'tickets', 'not_null:staff_id', (SELECT count(*) FROM tickets WHERE staff_id IS NULL)
  UNION ALL SELECT 'tickets', 'not_null:issued_at', (SELECT count(*) FROM tickets WHERE issued_at IS NULL)
  UNION ALL SELECT 'tickets', 'refers:reservation_id', (SELECT count(*) FROM tickets t
    WHERE reservation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reservations r WHERE r.reservation_id = t.reservation_id))
  UNION ALL SELECT 'tickets', 'refers:staff_id', (SELECT count(*) FROM tickets t
    WHERE staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.staff_id = t.staff_id))
  UNION ALL SELECT 'ticket_requests', 'unique:request_id',
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM ticket_requests GROUP BY request_id HAVING count(*) > 1))
  UNION ALL SELECT 'ticket_requests', 'not_null:request_id', (SELECT count(*) FROM ticket_requests WHERE request_id IS NULL)
  UNION ALL SELECT 'ticket_requests', 'not_null:reservation_id', (SELECT count(*) FROM ticket_requests WHERE reservation_id IS NULL)
  UNION ALL SELECT 'ticket_requests', 'not_null:staff_id', (SELECT count(*) FROM ticket_requests WHERE staff_id IS NULL)
  UNION ALL SELECT 'ticket_requests', 'not_null:requested_at', (SELECT count(*) FROM ticket_requests WHERE requested_at IS NULL)
  UNION ALL SELECT 'ticket_requests', 'not_null:received_at', (SELECT count(*) FROM ticket_requests WHERE received_at IS NULL)
  UNION ALL SELECT 'ticket_requests', 'refers:reservation_id', (SELECT count(*) FROM ticket_requests q
    WHERE reservation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reservations r WHERE r.reservation_id = q.reservation_id))
  UNION ALL SELECT 'ticket_requests', 'refers:staff_id', (SELECT count(*) FROM ticket_requests q
    WHERE staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.staff_id = q.staff_id))
)
SELECT table_name, check_name, CAST(n AS BIGINT) AS n_violations FROM checks
