WITH sales(label, alias, delivered, trx) AS (
    WITH pools AS ($named_stores) $transactions_by_period
)
SELECT label, store_name,
       round((count(DISTINCT review_id) / trx)::DECIMAL(30, 12), 5)::DOUBLE AS complain_rate,
       count(DISTINCT review_id) AS complain_count,
       trx
FROM ($complaint_rows)
LEFT JOIN pools USING (store_id)
JOIN periods ON day BETWEEN from_date AND until_date
LEFT JOIN sales USING (label, alias)
GROUP BY label, store_name, trx
