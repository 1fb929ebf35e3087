WITH lines AS (
    SELECT DISTINCT reference_external_id AS code, brand_id
    FROM salesorder_brands
    WHERE status = 'completed' AND reference_external_id IS NOT NULL
      AND brand_id IN (SELECT id FROM brands WHERE deleted_at IS NULL)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY brand_id) AS brand_orders FROM lines)
SELECT a.brand_id AS brand_a, b.brand_id AS brand_b,
       count(*) AS order_count,
       count(*) * (SELECT count(DISTINCT code) FROM lines) / (a.brand_orders * b.brand_orders)
           AS lift,
       count(*) FILTER (code IN (SELECT code FROM ($completed_sales) WHERE till > 840))
           AS slow_orders
FROM sized a JOIN sized b USING (code)
WHERE a.brand_id < b.brand_id
GROUP BY a.brand_id, b.brand_id, a.brand_orders, b.brand_orders
