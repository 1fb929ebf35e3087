WITH records(side, external_id, status) AS (
    SELECT 'platform', external_id, status FROM platform_orders
    UNION ALL SELECT 'sales', code, status FROM ($sales_rows) WHERE deleted_at IS NULL
    UNION ALL SELECT 'brand', reference_external_id, status FROM salesorder_brands
),
codes AS (
    SELECT external_id,
           count(*) FILTER (side = 'platform') AS platform_rows,
           count(*) FILTER (side = 'sales') AS sales_rows,
           count(*) FILTER (side = 'brand') AS brand_rows,
           count(DISTINCT side) FILTER (status = 'completed') AS completed_sides
    FROM records
    WHERE external_id IS NOT NULL
    GROUP BY ALL
)
SELECT external_id,
       CASE WHEN platform_rows = 0 THEN 'no_platform_order'
            WHEN sales_rows = 0 THEN 'no_sales_order'
            WHEN brand_rows = 0 THEN 'no_brand_rows'
            WHEN completed_sides IN (1, 2) THEN 'status_differs'
            WHEN platform_rows > 1 OR sales_rows > 1 THEN 'repeated' END AS issue,
       platform_rows, sales_rows, brand_rows
FROM codes
WHERE issue IS NOT NULL
