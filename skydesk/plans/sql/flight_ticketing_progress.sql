WITH res AS (SELECT DISTINCT reservation_id, flight_id FROM reservations),
tk AS (
  SELECT DISTINCT t.ticket_no, f.flight_id, f.flight_no, f.departs_at,
    floor((epoch_us(f.departs_at) - epoch_us(t.issued_at)) / 3600000000.0)::BIGINT AS hours_before
  FROM tickets t JOIN res r USING (reservation_id) JOIN flights f USING (flight_id)
),
hourly AS (SELECT flight_id, flight_no, departs_at, hours_before, count(*) AS n_tickets FROM tk GROUP BY ALL)
SELECT h.*,
  sum(n_tickets) OVER (PARTITION BY flight_id ORDER BY hours_before DESC)::BIGINT AS cumulative_tickets,
  (SELECT count(*) FROM res r WHERE r.flight_id = h.flight_id) AS n_reservations
FROM hourly h
