WITH req AS (
  SELECT DISTINCT request_id, reservation_id, staff_id, requested_at FROM ticket_requests WHERE requested_at IS NOT NULL
),
posting AS (
  SELECT staff_id, starts_at, arg_max(coalesce(desk, '-'), posting_id) AS desk FROM desk_postings GROUP BY staff_id, starts_at
),
placed AS (
  SELECT q.staff_id, requested_at, upper(trim(nullif(desk, '-'))) AS desk
  FROM req q ASOF LEFT JOIN posting p ON q.staff_id = p.staff_id AND q.requested_at >= p.starts_at
)
SELECT desk, time_bucket(INTERVAL 1 HOUR, requested_at) AS hour_start, count(*) AS n_requests, count(DISTINCT staff_id) AS n_staff
FROM placed GROUP BY ALL
