SELECT store_id, brand_id, channel_id, reference_external_id AS code, ordered_at,
       timezone('Asia/Jakarta', ordered_at)::DATE AS day
FROM salesorder_brands
WHERE status = 'completed' AND channel_id BETWEEN 1 AND 4 AND reference_external_id IS NOT NULL
  AND brand_id IN (SELECT id FROM brands WHERE deleted_at IS NULL)
