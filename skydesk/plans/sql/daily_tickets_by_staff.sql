SELECT staff_id, CAST(timezone('UTC', issued_at) AS DATE) AS issue_date, count(*) AS n_tickets
FROM (SELECT DISTINCT * FROM tickets) GROUP BY 1, 2
