SELECT store_id, isodow(local_at) AS iso_weekday, hour(local_at) AS local_hour,
       count(*) FILTER (till < 420) AS fast_orders,
       count(*) FILTER (till BETWEEN 420 AND 840) AS medium_orders,
       count(*) FILTER (till > 840) AS slow_orders,
       avg((till > 840)::INT) AS slow_share,
       avg(till) AS avg_serving_seconds
FROM ($timed_sales)
WHERE store_id IN (SELECT id FROM stores)
GROUP BY ALL
