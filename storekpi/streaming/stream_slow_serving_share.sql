SELECT store_id, local_at::DATE AS local_day,
       count(DISTINCT code) AS order_count,
       count(DISTINCT code) FILTER (coalesce(till, prep) > 840) AS slow_orders,
       slow_orders / order_count AS slow_share
FROM ($completed_sales) sale
JOIN ($platform_rows) platform ON external_id = code
    AND abs(epoch_us(platform.ordered_at) - epoch_us(sale.ordered_at)) <= 3600e6
WHERE channel_id BETWEEN 1 AND 3 AND store_id IS NOT NULL AND coalesce(till, prep) > 20
GROUP BY store_id, local_day
