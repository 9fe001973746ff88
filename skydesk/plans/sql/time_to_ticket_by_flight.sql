WITH tk AS (SELECT DISTINCT * FROM tickets),
res AS (SELECT DISTINCT reservation_id, flight_id, reserved_at FROM reservations),
d AS (
  SELECT r.flight_id, (epoch_us(t.issued_at) - epoch_us(r.reserved_at)) / 3600000000.0 AS h
  FROM tk t JOIN res r ON r.reservation_id = t.reservation_id
  WHERE r.flight_id IN (SELECT flight_id FROM flights)
)
SELECT flight_id, count(*) AS n_tickets, avg(h) AS avg_hours, max(h) AS max_hours
FROM d GROUP BY flight_id
