SELECT grouping(month_start, brand_id, channel_id) AS rolled_up, month_start, brand_id, channel_id,
       count(*) AS order_rows,
       count(*) FILTER (status = 'completed') AS completed_rows,
       avg(prep) FILTER (status = 'completed') AS avg_prep_seconds,
       count(*) FILTER (at_fault) AS cancellations,
       count(DISTINCT store_id) AS store_count
FROM ($merchant_orders)
WHERE ordered_at IS NOT NULL
GROUP BY CUBE (month_start, brand_id, channel_id)
HAVING count(*) > 0
