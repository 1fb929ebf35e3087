WITH placed AS (SELECT merchant_id FROM ($known_merchants) WHERE has_store),
facts(source_table, day, has_store, is_impossible) AS (
    SELECT 'mar_items', date, merchant_id IN (FROM placed),
           availability_percentage < 0 OR availability_percentage > 100
    FROM mar_items
    UNION ALL
    SELECT 'platform_orders', day, merchant_id IN (FROM placed), prep < 0 FROM ($platform_rows)
    UNION ALL
    SELECT 'salesorders', local_at::DATE, store_id IN (SELECT id FROM stores),
           ready_at < accepted_at
    FROM ($sales_rows)
    UNION ALL
    SELECT 'salesorder_brands', timezone('Asia/Jakarta', ordered_at)::DATE,
           store_id IN (SELECT id FROM stores), false
    FROM salesorder_brands
    UNION ALL
    SELECT 'reviews', timezone('Asia/Jakarta', reviewed_at)::DATE,
           store_id IN (SELECT id FROM stores), false
    FROM reviews
)
SELECT source_table,
       date_trunc('month', day)::DATE AS month_start,
       CASE WHEN day IS NULL THEN 'no_time'
            WHEN has_store IS NOT TRUE THEN 'no_store'
            WHEN is_impossible THEN 'bad_value'
            ELSE 'loaded' END AS outcome,
       count(*) AS row_count
FROM facts
GROUP BY ALL
