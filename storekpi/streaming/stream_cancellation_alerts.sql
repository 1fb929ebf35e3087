WITH windowed AS (
    SELECT store_id, external_id, at_fault,
           to_timestamp((floor(epoch(ordered_at) / 900) - unnest(range(4))) * 900) AS window_start
    FROM ($merchant_orders)
    WHERE ordered_at IS NOT NULL AND has_store
)
SELECT store_id, window_start,
       count(DISTINCT external_id) AS order_count,
       count(DISTINCT external_id) FILTER (at_fault) AS cancelled_orders
FROM windowed
GROUP BY store_id, window_start
HAVING cancelled_orders >= 3
