WITH res AS (
  SELECT DISTINCT r.reservation_id, r.flight_id,
    EXISTS (SELECT 1 FROM tickets t WHERE t.reservation_id = r.reservation_id) AS ticketed
  FROM reservations r
)
SELECT f.flight_id, f.flight_no, count(r.reservation_id) AS n_reservations,
       count(r.reservation_id) FILTER (WHERE r.ticketed) AS n_ticketed,
       count(r.reservation_id) FILTER (WHERE NOT r.ticketed) AS n_pending
FROM flights f LEFT JOIN res r ON r.flight_id = f.flight_id
GROUP BY f.flight_id, f.flight_no
