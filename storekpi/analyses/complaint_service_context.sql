WITH complained AS (
    SELECT review_id, store_id, min(reviewed_at) AS complained_at
    FROM ($complaint_rows)
    WHERE reviewed_at IS NOT NULL AND store_id IN (SELECT id FROM stores)
    GROUP BY ALL
),
earlier AS (
    SELECT complained.*, ordered_at, till > 840 AS is_slow,
           epoch_us(complained_at) - epoch_us(ordered_at) <= 86400e6 AS is_recent
    FROM complained
    LEFT JOIN ($timed_sales) sale
        ON sale.store_id = complained.store_id AND sale.ordered_at <= complained_at
)
SELECT review_id, store_id, complained_at,
       count(*) FILTER (is_recent) AS orders_24h,
       count(*) FILTER (is_recent AND is_slow) AS slow_orders_24h,
       max(ordered_at) FILTER (is_slow) AS last_slow_order_at
FROM earlier
GROUP BY ALL
