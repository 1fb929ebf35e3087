-- Every fact row's business day and time of arrival.
SELECT 'mar_items' AS source_table, date AS day, synced_at FROM mar_items
UNION ALL SELECT 'platform_orders', day, synced_at FROM ($platform_rows)
UNION ALL SELECT 'salesorders', local_at::DATE, synced_at FROM ($sales_rows)
UNION ALL SELECT 'salesorder_brands', timezone('Asia/Jakarta', ordered_at)::DATE, synced_at
          FROM salesorder_brands
UNION ALL SELECT 'reviews', timezone('Asia/Jakarta', reviewed_at)::DATE, synced_at FROM reviews
