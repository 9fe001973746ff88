WITH res AS (SELECT DISTINCT reservation_id, flight_id, reserved_at FROM reservations)
SELECT r.reservation_id, r.flight_id, f.departs_at, r.reserved_at,
  (epoch_us(r.reserved_at) - epoch_us(f.departs_at)) / 3600000000.0 AS hours_late
FROM res r JOIN flights f ON f.flight_id = r.flight_id
WHERE r.reserved_at > f.departs_at
