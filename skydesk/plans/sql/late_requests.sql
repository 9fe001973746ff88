SELECT q.*, CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM ticket_requests q
WHERE requested_at IS NOT NULL AND epoch_us(received_at) - epoch_us(requested_at) > 3600000000
