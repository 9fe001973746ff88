WITH tk AS (SELECT DISTINCT * FROM tickets)
SELECT s.staff_id, s.staff_name, count(t.ticket_no) AS n_tickets,
       min(t.issued_at) AS first_issued_at, max(t.issued_at) AS last_issued_at
FROM staff s LEFT JOIN tk t ON t.staff_id = s.staff_id
GROUP BY s.staff_id, s.staff_name
