SELECT * FROM tickets t WHERE t.reservation_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reservations r WHERE r.reservation_id = t.reservation_id)
