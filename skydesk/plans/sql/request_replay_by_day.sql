-- uses request_outcomes
, dated AS (
  SELECT c.*, CAST(timezone('UTC', c.received_at) AS DATE) AS batch_date FROM classified c
  WHERE c.outcome = 'ELIGIBLE'
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY reservation_id
                               ORDER BY batch_date, requested_at, request_id, staff_id) AS rn
  FROM dated
)
SELECT 'TK' || CAST(reservation_id AS VARCHAR) AS ticket_no, reservation_id, staff_id,
       requested_at AS issued_at, request_id, batch_date
FROM firsts WHERE rn = 1
