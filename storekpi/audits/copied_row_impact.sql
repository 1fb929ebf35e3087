WITH distinct_items AS (SELECT DISTINCT * EXCLUDE (synced_at) FROM mar_items),
distinct_orders AS (SELECT DISTINCT * EXCLUDE (synced_at) FROM platform_orders),
cleaned AS (
    WITH mar_items AS (FROM distinct_items), platform_orders AS (FROM distinct_orders),
    $monthly_scope
    $monthly_lines
),
as_reported AS (WITH $monthly_scope $monthly_lines)
SELECT store_id, month_year, kpi, reported, without_copies
FROM (UNPIVOT as_reported ON cmr_percentage, avg_serving_time, complain_rate, cancel_rate
      INTO NAME kpi VALUE reported)
JOIN (UNPIVOT cleaned ON cmr_percentage, avg_serving_time, complain_rate, cancel_rate
      INTO NAME kpi VALUE without_copies) USING (store_id, month_year, kpi)
WHERE reported <> without_copies
