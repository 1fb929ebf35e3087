WITH early_items AS (FROM mar_items WHERE synced_at < TIMESTAMPTZ '2025-11-10 00:00:00+00'),
early_orders AS (FROM platform_orders WHERE synced_at < TIMESTAMPTZ '2025-11-10 00:00:00+00'),
early_lines AS (FROM salesorder_brands WHERE synced_at < TIMESTAMPTZ '2025-11-10 00:00:00+00'),
early_reviews AS (FROM reviews WHERE synced_at < TIMESTAMPTZ '2025-11-10 00:00:00+00'),
early_days AS (FROM reference_dates WHERE date < DATE '2025-11-10'),
earlier AS (
    WITH mar_items AS (FROM early_items),
    platform_orders AS (FROM early_orders),
    salesorder_brands AS (FROM early_lines),
    reviews AS (FROM early_reviews),
    reference_dates AS (FROM early_days),
    $monthly_scope
    $monthly_lines
),
latest AS (WITH $monthly_scope $monthly_lines)
SELECT latest.* EXCLUDE (from_date, until_date),
       CASE WHEN earlier.store_id IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM latest THEN 'updated'
            ELSE 'unchanged' END AS refresh_action
FROM latest
LEFT JOIN earlier ON earlier.store_id = latest.store_id AND earlier.month_year = latest.month_year
