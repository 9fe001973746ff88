SELECT 'staff' AS table_name, staff_id AS key_value, count(*) AS n_rows
FROM staff GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'flights', flight_id, count(*) FROM flights GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'passengers', passenger_id, count(*) FROM passengers GROUP BY 2 HAVING count(*) > 1
