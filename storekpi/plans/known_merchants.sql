-- Merchants, with whether each of their references leads to a row.
SELECT id AS merchant_id, store_id, brand_id, channel_id,
       store_id IN (SELECT id FROM stores) AS has_store,
       brand_id IN (SELECT id FROM brands) AS has_brand,
       channel_id IN (SELECT id FROM channels) AS has_channel
FROM merchants
