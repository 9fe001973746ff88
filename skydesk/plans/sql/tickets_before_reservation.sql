WITH tk AS (SELECT DISTINCT * FROM tickets),
res AS (SELECT reservation_id, min(reserved_at) AS reserved_at FROM reservations GROUP BY 1)
SELECT t.ticket_no, t.reservation_id, r.reserved_at, t.issued_at,
  CAST(floor((epoch_us(r.reserved_at) - epoch_us(t.issued_at)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM tk t JOIN res r ON r.reservation_id = t.reservation_id
WHERE t.issued_at < r.reserved_at
