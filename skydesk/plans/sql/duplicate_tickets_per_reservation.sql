SELECT reservation_id, count(DISTINCT ticket_no) AS n_tickets FROM tickets
GROUP BY 1 HAVING count(DISTINCT ticket_no) >= 2
