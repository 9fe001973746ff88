WITH res AS (
  SELECT DISTINCT r.reservation_id, r.passenger_id,
    EXISTS (SELECT 1 FROM tickets t WHERE t.reservation_id = r.reservation_id) AS ticketed
  FROM reservations r
)
SELECT p.passenger_id, count(r.reservation_id) AS n_reservations,
       count(r.reservation_id) FILTER (WHERE r.ticketed) AS n_ticketed
FROM passengers p LEFT JOIN res r ON r.passenger_id = p.passenger_id
GROUP BY p.passenger_id
