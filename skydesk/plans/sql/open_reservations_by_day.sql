WITH r AS (
  SELECT DISTINCT reservation_id, reserved_at, departs_at, issued_at
  FROM reservations
  LEFT JOIN flights USING (flight_id)
  LEFT JOIN (SELECT reservation_id, min(issued_at) AS issued_at FROM tickets GROUP BY reservation_id) USING (reservation_id)
),
change AS (
  SELECT reserved_at AS happened_at, 1 AS opened, 0 AS ticketed, 0 AS lapsed FROM r
  UNION ALL
  SELECT greatest(reserved_at, issued_at), 0, 1, 0 FROM r WHERE issued_at IS NOT NULL AND (departs_at IS NULL OR departs_at >= issued_at)
  UNION ALL
  SELECT greatest(reserved_at, departs_at), 0, 0, 1 FROM r WHERE departs_at IS NOT NULL AND (issued_at IS NULL OR departs_at < issued_at)
),
days AS (
  SELECT CAST(happened_at AS DATE) AS day, sum(opened)::BIGINT AS n_opened, sum(ticketed)::BIGINT AS n_ticketed, sum(lapsed)::BIGINT AS n_lapsed
  FROM change GROUP BY 1
)
SELECT *, (sum(n_opened - n_ticketed - n_lapsed) OVER (ORDER BY day))::BIGINT AS n_open FROM days
