SELECT r.*, 'passenger_required' AS rule FROM reservations r WHERE passenger_id IS NULL
UNION ALL
SELECT r.*, 'status_required' FROM reservations r WHERE status IS NULL
UNION ALL
SELECT r.*, 'status_valid' FROM reservations r WHERE status NOT IN ('RESERVED', 'TICKETED')
