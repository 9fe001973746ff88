SELECT q.*, 'request_id_required' AS rule FROM ticket_requests q WHERE request_id IS NULL
UNION ALL
SELECT q.*, 'reservation_id_required' FROM ticket_requests q WHERE reservation_id IS NULL
UNION ALL
SELECT q.*, 'staff_id_required' FROM ticket_requests q WHERE staff_id IS NULL
UNION ALL
SELECT q.*, 'requested_at_required' FROM ticket_requests q WHERE requested_at IS NULL
UNION ALL
SELECT q.*, 'received_after_request' FROM ticket_requests q WHERE received_at < requested_at
