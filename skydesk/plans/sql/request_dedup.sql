SELECT request_id, reservation_id, staff_id, requested_at,
       min(received_at) AS received_at, count(*) AS n_rows
FROM ticket_requests
GROUP BY request_id, reservation_id, staff_id, requested_at
