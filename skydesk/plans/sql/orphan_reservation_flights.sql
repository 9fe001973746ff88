SELECT * FROM reservations r WHERE r.flight_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.flight_id = r.flight_id)
