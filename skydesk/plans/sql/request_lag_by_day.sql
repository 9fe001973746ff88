SELECT CAST(timezone('UTC', received_at) AS DATE) AS receive_date, count(*) AS n_rows,
  count(requested_at) AS n_timed,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS n_late,
  CAST(floor(max(epoch_us(received_at) - epoch_us(requested_at)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM ticket_requests GROUP BY 1
