WITH req AS (
  SELECT DISTINCT request_id, reservation_id, staff_id, requested_at FROM ticket_requests
  WHERE reservation_id IS NOT NULL
),
counts AS (
  SELECT reservation_id, count(*) AS n_requests, count(DISTINCT staff_id) AS n_staff
  FROM req GROUP BY reservation_id
)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, reservation_id) AS INTEGER) AS rank,
       reservation_id, n_requests, n_staff
FROM counts ORDER BY n_requests DESC, reservation_id LIMIT 20
