-- Final outcome of every distinct request in ticket_requests, settled against
-- staff, reservations and tickets. Defines the views req, res and resolved.
WITH req AS (
  SELECT request_id, reservation_id, staff_id, requested_at,
         min(received_at) AS received_at, count(*) AS n_rows
  FROM ticket_requests
  GROUP BY request_id, reservation_id, staff_id, requested_at
),
res AS (
  SELECT reservation_id, min(reserved_at) AS reserved_at
  FROM reservations GROUP BY reservation_id
),
classified AS (
  SELECT q.request_id, q.reservation_id, q.staff_id, q.requested_at, q.received_at,
    CASE
      WHEN q.request_id IS NULL OR q.reservation_id IS NULL
        OR q.staff_id IS NULL OR q.requested_at IS NULL THEN 'INVALID_REQUEST'
      WHEN NOT EXISTS (SELECT 1 FROM staff s WHERE s.staff_id = q.staff_id) THEN 'UNKNOWN_STAFF'
      WHEN r.reservation_id IS NULL THEN 'NO_RESERVATION'
      WHEN r.reserved_at > q.requested_at THEN 'NOT_YET_RESERVED'
      WHEN EXISTS (SELECT 1 FROM tickets t WHERE t.reservation_id = q.reservation_id)
        THEN 'ALREADY_TICKETED'
      ELSE 'ELIGIBLE'
    END AS outcome
  FROM req q LEFT JOIN res r ON q.reservation_id = r.reservation_id
),
resolved AS (
  SELECT request_id, reservation_id, staff_id, requested_at, received_at,
    CASE
      WHEN outcome <> 'ELIGIBLE' THEN outcome
      WHEN row_number() OVER (PARTITION BY reservation_id, outcome
                              ORDER BY requested_at, request_id, staff_id) = 1 THEN 'ISSUED'
      ELSE 'ALREADY_TICKETED'
    END AS outcome
  FROM classified
)
