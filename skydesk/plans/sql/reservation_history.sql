-- uses request_outcomes
, events AS (
  SELECT reservation_id, reserved_at AS event_at, 1 AS kind, 'RESERVED' AS event, NULL AS staff_id, NULL AS request_id, NULL AS outcome FROM res
  UNION ALL
  SELECT reservation_id, requested_at, 2, 'REQUESTED', staff_id, request_id, outcome FROM resolved WHERE requested_at IS NOT NULL
  UNION ALL
  SELECT reservation_id, issued_at, 3, 'TICKETED', staff_id, request_id, NULL FROM (SELECT DISTINCT * FROM tickets)
  UNION ALL
  SELECT reservation_id, departs_at, 4, 'DEPARTED', NULL, NULL, NULL
  FROM (SELECT DISTINCT reservation_id, flight_id FROM reservations) JOIN flights USING (flight_id)
)
SELECT reservation_id,
  row_number() OVER (PARTITION BY reservation_id ORDER BY event_at, kind, request_id NULLS LAST, staff_id NULLS LAST) AS seq,
  event_at, event, staff_id, request_id, outcome
FROM events WHERE reservation_id IN (SELECT reservation_id FROM reservations)
