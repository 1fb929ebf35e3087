WITH items AS (
    SELECT store_id, month_start, item_name, count(DISTINCT date) AS out_days,
           count(DISTINCT (merchant_id, date)) AS merchant_days
    FROM ($item_readings) JOIN ($known_merchants) USING (merchant_id)
    WHERE availability = 0 AND has_store
    GROUP BY ALL
)
SELECT store_id, month_start,
       row_number() OVER (
           PARTITION BY store_id, month_start ORDER BY out_days DESC, merchant_days DESC, item_name
       ) AS item_rank,
       item_name, out_days, merchant_days
FROM items
QUALIFY item_rank <= 5
