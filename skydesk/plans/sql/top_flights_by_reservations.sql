WITH counts AS (
  SELECT f.flight_id, f.flight_no, f.departs_at, count(DISTINCT r.reservation_id) AS n_reservations
  FROM flights f LEFT JOIN reservations r ON r.flight_id = f.flight_id
  GROUP BY f.flight_id, f.flight_no, f.departs_at
)
SELECT CAST(row_number() OVER (ORDER BY n_reservations DESC, flight_id) AS INTEGER) AS rank,
       flight_id, flight_no, departs_at, n_reservations
FROM counts
ORDER BY n_reservations DESC, flight_id
LIMIT 10
