SELECT reference_external_id AS external_id, store_id, brand_id, status
FROM salesorder_brands
WHERE reference_external_id IS NOT NULL
