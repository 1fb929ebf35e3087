WITH used(source_table, column_name, ids) AS (
    SELECT 'mar_items', 'merchant_id', list(merchant_id) FROM mar_items
    UNION ALL SELECT 'mar_items', 'mar_reason_id', list(mar_reason_id) FROM mar_items
    UNION ALL SELECT 'platform_orders', 'merchant_id', list(merchant_id) FROM platform_orders
    UNION ALL SELECT 'salesorders', 'store_id', list(store_id) FROM salesorders
    UNION ALL SELECT 'salesorders', 'channel_id', list(channel_id) FROM salesorders
    UNION ALL SELECT 'salesorder_brands', 'store_id', list(store_id) FROM salesorder_brands
    UNION ALL SELECT 'salesorder_brands', 'brand_id', list(brand_id) FROM salesorder_brands
    UNION ALL SELECT 'salesorder_brands', 'channel_id', list(channel_id) FROM salesorder_brands
    UNION ALL SELECT 'reviews', 'store_id', list(store_id) FROM reviews
    UNION ALL SELECT 'merchants', 'store_id', list(store_id) FROM merchants
    UNION ALL SELECT 'merchants', 'brand_id', list(brand_id) FROM merchants
    UNION ALL SELECT 'merchants', 'channel_id', list(channel_id) FROM merchants
),
targets(column_name, id, found) AS (
    SELECT 'merchant_id', id, true FROM merchants
    UNION ALL SELECT 'mar_reason_id', id, true FROM mar_reasons
    UNION ALL SELECT 'store_id', id, true FROM stores
    UNION ALL SELECT 'brand_id', id, true FROM brands
    UNION ALL SELECT 'channel_id', id, true FROM channels
),
uses AS (SELECT source_table, column_name, unnest(ids) AS id, true AS is_row FROM used)
SELECT source_table, column_name,
       count(is_row) AS row_count,
       count(is_row) - count(id) AS null_rows,
       count(id) FILTER (found IS NULL) AS dangling_rows,
       count(DISTINCT id) FILTER (found IS NULL) AS dangling_ids
FROM (SELECT source_table, column_name FROM used)
LEFT JOIN uses USING (source_table, column_name)
LEFT JOIN targets USING (column_name, id)
GROUP BY ALL
