WITH res AS (
  SELECT DISTINCT r.reservation_id, r.passenger_id,
    EXISTS (SELECT 1 FROM tickets t WHERE t.reservation_id = r.reservation_id) AS ticketed
  FROM reservations r
)
SELECT p.passenger_id, p.passenger_name, count(*) AS n_reservations
FROM passengers p JOIN res r ON r.passenger_id = p.passenger_id
GROUP BY p.passenger_id, p.passenger_name
HAVING count(*) FILTER (WHERE r.ticketed) = 0
