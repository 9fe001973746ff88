SELECT table_name, n_rows, n_rows >= 7 AS meets_minimum FROM (
  SELECT 'staff' AS table_name, count(*) AS n_rows FROM staff
  UNION ALL SELECT 'flights', count(*) FROM flights
  UNION ALL SELECT 'passengers', count(*) FROM passengers
  UNION ALL SELECT 'reservations', count(*) FROM reservations
  UNION ALL SELECT 'tickets', count(*) FROM tickets
  UNION ALL SELECT 'ticket_requests', count(*) FROM ticket_requests
)
