SELECT f.flight_id, f.flight_no, f.departs_at FROM flights f
WHERE NOT EXISTS (SELECT 1 FROM reservations r WHERE r.flight_id = f.flight_id)
