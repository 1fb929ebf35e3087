WITH keys(source_table, complete, key_rows, versions) AS (
    SELECT 'mar_items', merchant_id IS NOT NULL AND date IS NOT NULL AND item_name IS NOT NULL,
           count(*), count(DISTINCT (availability_percentage, mar_reason_id))
    FROM mar_items GROUP BY merchant_id, date, item_name
    UNION ALL
    SELECT 'platform_orders', external_id IS NOT NULL, count(*), count(DISTINCT version)
    FROM (SELECT * EXCLUDE (synced_at) FROM platform_orders) version GROUP BY external_id
    UNION ALL
    SELECT 'salesorders', reference_external_id IS NOT NULL, count(*), count(DISTINCT version)
    FROM (SELECT * EXCLUDE (synced_at) FROM salesorders) version GROUP BY reference_external_id
    UNION ALL
    SELECT 'salesorder_brands', reference_external_id IS NOT NULL AND brand_id IS NOT NULL,
           count(*), count(DISTINCT version)
    FROM (SELECT * EXCLUDE (synced_at) FROM salesorder_brands) version
    GROUP BY reference_external_id, brand_id
    UNION ALL
    SELECT 'reviews', id IS NOT NULL, count(*), count(DISTINCT version)
    FROM (SELECT * EXCLUDE (synced_at) FROM reviews) version GROUP BY id
)
SELECT source_table,
       count(key_rows) AS key_count,
       count(*) FILTER (key_rows > 1) AS repeated_keys,
       count(*) FILTER (versions > 1) AS conflicting_keys,
       ifnull(sum(key_rows) - sum(versions), 0)::BIGINT AS surplus_copies,
       ifnull(max(key_rows), 0) AS max_rows_per_key
FROM unnest(['mar_items', 'platform_orders', 'salesorders', 'salesorder_brands', 'reviews'])
    AS facts(source_table)
LEFT JOIN (FROM keys WHERE complete) USING (source_table)
GROUP BY ALL
