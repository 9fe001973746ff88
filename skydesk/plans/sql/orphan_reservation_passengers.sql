SELECT * FROM reservations r WHERE r.passenger_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passenger_id = r.passenger_id)
