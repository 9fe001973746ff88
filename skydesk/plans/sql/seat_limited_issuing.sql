-- uses request_outcomes
, place AS (SELECT DISTINCT reservation_id, flight_id FROM reservations),
taken AS (
  SELECT flight_id, count(*) AS n FROM place WHERE reservation_id IN (SELECT reservation_id FROM tickets) GROUP BY flight_id
),
ranked AS (
  SELECT q.*, p.flight_id, row_number() OVER (PARTITION BY flight_id ORDER BY requested_at, reservation_id) AS seat_rank
  FROM resolved q JOIN place p USING (reservation_id) WHERE outcome = 'ISSUED'
)
SELECT reservation_id, flight_id, staff_id, request_id, requested_at, seat_rank,
  CASE WHEN seat_rank <= coalesce(seats, 0) - coalesce(n, 0) THEN 'ISSUED' ELSE 'WAITLISTED' END AS decision,
  CASE WHEN seat_rank <= coalesce(seats, 0) - coalesce(n, 0) THEN 'TK' || reservation_id END AS ticket_no
FROM ranked LEFT JOIN flight_seats USING (flight_id) LEFT JOIN taken USING (flight_id)
