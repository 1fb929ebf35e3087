WITH orders_taken AS (
    SELECT merchant_id, month_start, day,
           NOT EXISTS (
               FROM mar_items item
               WHERE item.merchant_id = taken.merchant_id AND item.date = taken.day
                 AND item.availability_percentage IS NOT NULL
           ) AS unreported
    FROM ($merchant_orders) taken
    WHERE status = 'completed' AND channel_id BETWEEN 1 AND 4 AND day IS NOT NULL
)
SELECT merchant_id, month_start,
       count(DISTINCT day) AS trading_days,
       count(DISTINCT day) FILTER (unreported) AS unreported_days,
       count(*) FILTER (unreported) AS unreported_orders
FROM orders_taken
GROUP BY merchant_id, month_start
HAVING unreported_days > 0
