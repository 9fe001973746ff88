SELECT DISTINCT r.reservation_id, r.passenger_id, r.flight_id, r.reserved_at,
  CASE WHEN EXISTS (SELECT 1 FROM tickets t WHERE t.reservation_id = r.reservation_id)
       THEN 'TICKETED' ELSE 'RESERVED' END AS status
FROM reservations r
