SELECT * FROM ($merchant_orders)
WHERE status = 'completed' AND has_store AND channel_id BETWEEN 1 AND 3
