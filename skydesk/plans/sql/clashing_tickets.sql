WITH taken AS (
  SELECT DISTINCT passenger_id, flight_id, departs_at
  FROM reservations JOIN flights USING (flight_id)
  WHERE passenger_id IS NOT NULL AND reservation_id IN (SELECT reservation_id FROM tickets)
)
SELECT a.passenger_id, a.flight_id AS first_flight_id, a.departs_at AS first_departs_at,
  b.flight_id AS second_flight_id, b.departs_at AS second_departs_at
FROM taken a JOIN taken b ON a.passenger_id = b.passenger_id
WHERE (a.departs_at, a.flight_id) < (b.departs_at, b.flight_id) AND b.departs_at - a.departs_at < INTERVAL 2 HOUR
