SELECT external_id, merchant_id, ordered_at, store_id, brand_id, channel_id
FROM ($merchant_orders)
WHERE has_store
