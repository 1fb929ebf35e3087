WITH readings AS (
    SELECT *, max(availability) OVER (PARTITION BY brand_id, item_name, date, store_id) < 100
                  AS is_short
    FROM ($merchant_availability)
    WHERE date IS NOT NULL AND item_name IS NOT NULL AND availability BETWEEN 0 AND 100
      AND has_store AND has_brand
), widespread AS (
    SELECT brand_id, item_name, date,
           date - (row_number() OVER (PARTITION BY brand_id, item_name ORDER BY date))::INT AS run
    FROM readings
    GROUP BY brand_id, item_name, date
    HAVING count(DISTINCT store_id) FILTER (is_short) >= greatest(3, count(DISTINCT store_id) / 2)
)
SELECT brand_id, item_name, min(date) AS start_day, max(date) AS end_day,
       count(DISTINCT store_id) AS store_count,
       sum(1 - availability / 100) AS lost_item_days,
       sum(if(is_counted, 1 - availability / 100, 0)) AS blamed_item_days
FROM readings JOIN widespread USING (brand_id, item_name, date)
WHERE is_short
GROUP BY brand_id, item_name, run
