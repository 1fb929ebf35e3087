SELECT store_id, date_trunc('month', day)::DATE AS month_start,
       count(DISTINCT code) AS transactions,
       count(DISTINCT review_id) AS complaints,
       complaints / nullif(transactions, 0) AS complain_rate
FROM (($transaction_rows) UNION ALL BY NAME ($complaint_rows))
WHERE day IS NOT NULL AND store_id IN (SELECT id FROM stores)
GROUP BY store_id, month_start
