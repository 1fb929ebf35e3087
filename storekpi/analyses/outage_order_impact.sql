WITH menus AS (
    SELECT merchant_id, date AS day,
           count(DISTINCT item_name) FILTER (availability = 0) / count(DISTINCT item_name) AS off
    FROM ($item_readings)
    WHERE merchant_id IN (SELECT id FROM merchants)
    GROUP BY ALL
),
sales AS (
    SELECT merchant_id, day, count(DISTINCT external_id) AS taken
    FROM ($platform_rows)
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT merchant_id,
       count(*) FILTER (off >= 0.5) AS outage_days,
       count(*) FILTER (off = 0) AS normal_days,
       avg(ifnull(taken, 0)) FILTER (off >= 0.5) AS outage_day_orders,
       avg(ifnull(taken, 0)) FILTER (off = 0) AS normal_day_orders,
       (normal_day_orders - outage_day_orders) * outage_days AS lost_orders
FROM menus LEFT JOIN sales USING (merchant_id, day)
GROUP BY merchant_id
HAVING outage_days > 0 AND normal_days > 0
