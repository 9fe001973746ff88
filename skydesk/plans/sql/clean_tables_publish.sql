WITH r AS (
  SELECT DISTINCT reservation_id, CASE
    WHEN passenger_id IS NULL OR passenger_id NOT IN (SELECT passenger_id FROM passengers) THEN 'UNKNOWN_PASSENGER'
    WHEN flight_id NOT IN (SELECT flight_id FROM flights) THEN 'UNKNOWN_FLIGHT'
  END AS reason
  FROM reservations
),
t AS (
  SELECT ticket_no, reservation_id, issued_at, CASE
    WHEN r.reservation_id IS NULL THEN 'UNKNOWN_RESERVATION'
    WHEN r.reason IS NOT NULL THEN 'QUARANTINED_RESERVATION'
    WHEN staff_id NOT IN (SELECT staff_id FROM staff) THEN 'UNKNOWN_STAFF'
  END AS reason
  FROM (SELECT DISTINCT * FROM tickets) LEFT JOIN r USING (reservation_id)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reservation_id, reason IS NULL ORDER BY issued_at, ticket_no) AS n FROM t
)
SELECT 'reservations' AS table_name, reservation_id::VARCHAR AS row_key, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT 'tickets', ticket_no, coalesce(reason, 'SECOND_TICKET') FROM ranked WHERE reason IS NOT NULL OR n > 1
