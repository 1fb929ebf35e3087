SELECT merchant_id, avg(kitchen_preparation_duration) AS avg_prep_seconds
FROM ($completed_orders)
GROUP BY ALL
