SELECT hour(timezone('Asia/Jakarta', ordered_at)) AS local_hour, count(*) AS order_rows
FROM platform_orders
GROUP BY ALL
