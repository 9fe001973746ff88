-- uses request_outcomes
, ranked AS (
  SELECT reservation_id, request_id, staff_id, requested_at,
         count(*) OVER (PARTITION BY reservation_id) AS n_eligible,
         count(*) OVER (PARTITION BY reservation_id, requested_at) AS n_same_instant,
         row_number() OVER (PARTITION BY reservation_id
                            ORDER BY requested_at, request_id, staff_id) AS rn
  FROM classified WHERE outcome = 'ELIGIBLE'
)
SELECT reservation_id, n_eligible, request_id AS winner_request_id,
       staff_id AS winner_staff_id, requested_at AS first_requested_at,
       n_same_instant > 1 AS tied_at_first
FROM ranked WHERE rn = 1 AND n_eligible >= 2
