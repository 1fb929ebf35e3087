SELECT store_id, round(avg(prep)::DECIMAL(30, 9), 2)::DOUBLE AS avg_prep_seconds
FROM ($delivery_orders)
WHERE ordered_at IS NOT NULL
GROUP BY ALL
