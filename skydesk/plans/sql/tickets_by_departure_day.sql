WITH res AS (
  SELECT DISTINCT r.reservation_id, r.flight_id,
    EXISTS (SELECT 1 FROM tickets t WHERE t.reservation_id = r.reservation_id) AS ticketed
  FROM reservations r
)
SELECT CAST(timezone('UTC', f.departs_at) AS DATE) AS departure_date,
       count(DISTINCT f.flight_id) AS n_flights,
       count(DISTINCT r.reservation_id) AS n_reservations,
       count(DISTINCT r.reservation_id) FILTER (WHERE r.ticketed) AS n_ticketed
FROM flights f LEFT JOIN res r ON r.flight_id = f.flight_id
GROUP BY 1
