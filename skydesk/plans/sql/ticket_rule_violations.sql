SELECT t.*, 'ticket_no_format' AS rule FROM tickets t
WHERE ticket_no <> 'TK' || CAST(reservation_id AS VARCHAR)
