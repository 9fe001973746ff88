SELECT reservation_id, passenger_id, flight_id, reserved_at, status, count(*) AS n_rows
FROM reservations
GROUP BY reservation_id, passenger_id, flight_id, reserved_at, status
