WITH platform AS (
    SELECT * FROM ($current_orders_upsert) LEFT JOIN ($known_merchants) USING (merchant_id)
), sale AS (
    SELECT *, code AS external_id
    FROM ($sales_rows)
    WHERE code IS NOT NULL AND deleted_at IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY code
        ORDER BY synced_at DESC, ordered_at DESC NULLS LAST, store_id DESC NULLS LAST,
                 channel_id DESC NULLS LAST, accepted_at DESC NULLS LAST,
                 ready_at DESC NULLS LAST, status DESC NULLS LAST
    )
), branded AS (
    SELECT reference_external_id AS external_id,
           string_agg(brand_id::VARCHAR, ',' ORDER BY brand_id) AS brand_ids
    FROM (SELECT DISTINCT reference_external_id, brand_id FROM salesorder_brands)
    WHERE reference_external_id IS NOT NULL
    GROUP BY ALL
)
SELECT external_id,
       coalesce(platform.store_id, sale.store_id) AS store_id,
       coalesce(platform.channel_id, sale.channel_id) AS channel_id,
       coalesce(platform.ordered_at, sale.ordered_at) AS ordered_at,
       timezone('Asia/Jakarta', coalesce(platform.ordered_at, sale.ordered_at))::DATE AS local_day,
       coalesce(platform.status, sale.status) AS status,
       brand_ids,
       CASE WHEN coalesce(till, kitchen_preparation_duration) > 20
            THEN coalesce(till, kitchen_preparation_duration) END AS serving_seconds
FROM platform FULL JOIN sale USING (external_id) FULL JOIN branded USING (external_id)
