SELECT ticket_no, count(*) AS n_rows FROM tickets GROUP BY 1 HAVING count(*) > 1
