WITH res AS (
  SELECT DISTINCT r.reservation_id, r.flight_id FROM reservations r
  WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.reservation_id = r.reservation_id)
)
SELECT CAST(timezone('UTC', f.departs_at) AS DATE) AS departure_date,
       count(DISTINCT r.reservation_id) AS n_pending
FROM flights f LEFT JOIN res r ON r.flight_id = f.flight_id
GROUP BY 1
