-- uses request_outcomes
, outcomes(outcome) AS (
  VALUES ('ISSUED'), ('ALREADY_TICKETED'), ('INVALID_REQUEST'),
         ('UNKNOWN_STAFF'), ('NO_RESERVATION'), ('NOT_YET_RESERVED')
)
SELECT o.outcome, CAST(count(r.outcome) AS BIGINT) AS n_requests
FROM outcomes o LEFT JOIN resolved r ON r.outcome = o.outcome
GROUP BY o.outcome
