SELECT request_id, count(*) AS n_rows FROM ticket_requests GROUP BY 1 HAVING count(*) > 1
