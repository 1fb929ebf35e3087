SELECT external_id, merchant_id, ordered_at, kitchen_preparation_duration
FROM platform_orders
WHERE status = 'completed'
