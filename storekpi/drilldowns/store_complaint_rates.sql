SELECT store_id, count(DISTINCT review_id) AS complaints, transactions,
       round((complaints / transactions)::DECIMAL(30, 12), 5)::DOUBLE AS complain_rate
FROM ($complaint_rows) LEFT JOIN ($store_transactions) USING (store_id)
GROUP BY store_id, transactions
