WITH tk AS (SELECT DISTINCT * FROM tickets)
SELECT reservation_id,
  min(ticket_no) FILTER (WHERE ticket_no = 'TK' || CAST(reservation_id AS VARCHAR)) AS original_ticket_no,
  min(issued_at) FILTER (WHERE ticket_no = 'TK' || CAST(reservation_id AS VARCHAR)) AS original_issued_at,
  min(ticket_no) FILTER (WHERE ticket_no = 'TK' || CAST(reservation_id AS VARCHAR) || 'R') AS reissue_ticket_no,
  min(issued_at) FILTER (WHERE ticket_no = 'TK' || CAST(reservation_id AS VARCHAR) || 'R') AS reissued_at,
  (epoch_us(min(issued_at) FILTER (WHERE ticket_no = 'TK' || CAST(reservation_id AS VARCHAR) || 'R'))
   - epoch_us(min(issued_at) FILTER (WHERE ticket_no = 'TK' || CAST(reservation_id AS VARCHAR))))
   / 3600000000.0 AS hours_to_reissue
FROM tk
GROUP BY reservation_id
HAVING count(*) FILTER (WHERE ticket_no = 'TK' || CAST(reservation_id AS VARCHAR) || 'R') > 0
