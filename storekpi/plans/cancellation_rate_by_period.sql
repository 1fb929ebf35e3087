WITH sales(label, alias, trx, online) AS ($transactions_by_period)
SELECT label, store_name,
       round((count(*) / trx)::DECIMAL(30, 12), 5)::DOUBLE AS cancel_rate,
       count(*) AS cancel_count,
       trx
FROM ($merchant_orders)
JOIN pools USING (store_id)
JOIN periods ON day BETWEEN from_date AND until_date
LEFT JOIN sales USING (label, alias)
WHERE at_fault AND has_channel
GROUP BY label, store_name, trx
