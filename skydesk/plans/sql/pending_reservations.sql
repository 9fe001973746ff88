SELECT DISTINCT reservation_id, passenger_id, flight_id, reserved_at, status
FROM reservations r
WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.reservation_id = r.reservation_id)
