WITH res AS (SELECT DISTINCT * FROM reservations WHERE passenger_id IS NOT NULL)
SELECT passenger_id, flight_id, count(DISTINCT reservation_id) AS n_reservations,
       min(reserved_at) AS first_reserved_at
FROM res GROUP BY passenger_id, flight_id
HAVING count(DISTINCT reservation_id) >= 2
