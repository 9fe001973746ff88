SELECT * FROM tickets t WHERE t.staff_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staff s WHERE s.staff_id = t.staff_id)
