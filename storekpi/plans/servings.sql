SELECT sale.*, line.brand_id, coalesce(till, platform.kitchen_preparation_duration) AS serving_time
FROM ($completed_sales) sale
JOIN platform_orders platform ON platform.external_id = sale.code
JOIN salesorder_brands line ON line.reference_external_id = sale.code
WHERE sale.channel_id IN (SELECT id FROM channels WHERE id BETWEEN 1 AND 3) AND serving_time > 20
