WITH derived AS (
  SELECT DISTINCT r.reservation_id, r.status AS stored_status,
    CASE WHEN EXISTS (SELECT 1 FROM tickets t WHERE t.reservation_id = r.reservation_id)
         THEN 'TICKETED' ELSE 'RESERVED' END AS derived_status
  FROM reservations r
)
SELECT * FROM derived WHERE stored_status IS DISTINCT FROM derived_status
