WITH res AS (SELECT reservation_id, min(reserved_at) AS reserved_at FROM reservations GROUP BY 1),
pending AS (
  SELECT * FROM res r
  WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.reservation_id = r.reservation_id)
),
rows AS (
  SELECT q.*, p.reserved_at,
         q.staff_id IN (SELECT staff_id FROM staff) AS known
  FROM ticket_requests q JOIN pending p ON p.reservation_id = q.reservation_id
)
SELECT reservation_id, count(*) AS n_rows,
  count(*) FILTER (WHERE requested_at < reserved_at) AS n_too_early,
  count(*) FILTER (WHERE staff_id IS NOT NULL AND NOT known) AS n_unknown_staff,
  count(*) FILTER (WHERE request_id IS NULL OR staff_id IS NULL OR requested_at IS NULL) AS n_incomplete
FROM rows
GROUP BY reservation_id
HAVING count(*) FILTER (WHERE request_id IS NOT NULL AND staff_id IS NOT NULL
                          AND requested_at IS NOT NULL AND known
                          AND reserved_at <= requested_at) = 0
