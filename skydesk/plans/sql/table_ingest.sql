SELECT 'staff' AS table_name, (SELECT count(*) FROM staff) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM staff)) AS n_distinct_rows
UNION ALL SELECT 'flights', (SELECT count(*) FROM flights),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM flights))
UNION ALL SELECT 'passengers', (SELECT count(*) FROM passengers),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM passengers))
UNION ALL SELECT 'reservations', (SELECT count(*) FROM reservations),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM reservations))
UNION ALL SELECT 'tickets', (SELECT count(*) FROM tickets),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets))
UNION ALL SELECT 'ticket_requests', (SELECT count(*) FROM ticket_requests),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_requests))
