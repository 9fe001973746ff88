WITH res AS (
  SELECT DISTINCT reservation_id, flight_id, reservation_id IN (SELECT reservation_id FROM tickets) AS ticketed FROM reservations
),
n AS (SELECT flight_id, count(*) AS n_reservations, count(*) FILTER (ticketed) AS n_ticketed FROM res GROUP BY flight_id),
s AS (SELECT flight_id, CASE WHEN seats < 0 THEN 0 ELSE seats END AS seats FROM flight_seats)
SELECT f.flight_id, f.flight_no, f.departs_at, s.seats,
  coalesce(n_reservations, 0) AS n_reservations, coalesce(n_ticketed, 0) AS n_ticketed,
  CASE WHEN s.seats > 0 THEN coalesce(n_ticketed, 0) / s.seats::DOUBLE END AS load_factor,
  CASE WHEN s.seats IS NOT NULL THEN greatest(coalesce(n_reservations, 0) - s.seats, 0) END AS n_overbooked
FROM flights f LEFT JOIN n USING (flight_id) LEFT JOIN s USING (flight_id)
