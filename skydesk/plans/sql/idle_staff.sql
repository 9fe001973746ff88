SELECT s.staff_id, s.staff_name FROM staff s
WHERE NOT EXISTS (SELECT 1 FROM tickets t WHERE t.staff_id = s.staff_id)
  AND NOT EXISTS (SELECT 1 FROM ticket_requests q WHERE q.staff_id = s.staff_id)
