SELECT merchant_id, status, count(*) AS order_rows FROM platform_orders GROUP BY ALL
