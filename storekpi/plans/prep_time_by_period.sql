-- Rounding goes through a decimal, so that an exact half goes away from zero.
SELECT label, store_name,
       round(avg(prep)::DECIMAL(30, 9), 2)::DOUBLE AS kitchen_preparation_duration
FROM ($delivery_orders)
JOIN pools USING (store_id)
JOIN periods ON day BETWEEN from_date AND until_date
GROUP BY ALL
