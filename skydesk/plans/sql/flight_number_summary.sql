WITH res AS (
  SELECT DISTINCT r.reservation_id, r.flight_id,
    EXISTS (SELECT 1 FROM tickets t WHERE t.reservation_id = r.reservation_id) AS ticketed
  FROM reservations r
),
per_flight AS (
  SELECT f.flight_id, f.flight_no, f.departs_at, count(r.reservation_id) AS n_res,
         count(r.reservation_id) FILTER (WHERE r.ticketed) AS n_tk
  FROM flights f LEFT JOIN res r ON r.flight_id = f.flight_id
  GROUP BY f.flight_id, f.flight_no, f.departs_at
)
SELECT flight_no, count(*) AS n_departures, CAST(sum(n_res) AS BIGINT) AS n_reservations,
       CAST(sum(n_tk) AS BIGINT) AS n_ticketed, min(departs_at) AS first_departure,
       max(departs_at) AS last_departure
FROM per_flight GROUP BY flight_no
