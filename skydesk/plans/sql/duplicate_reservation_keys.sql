SELECT reservation_id, count(*) AS n_rows FROM reservations GROUP BY 1 HAVING count(*) > 1
