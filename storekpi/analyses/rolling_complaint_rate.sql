WITH sales AS (
    SELECT store_id, date AS window_end, count(DISTINCT code) AS transactions
    FROM ($transaction_rows) JOIN reference_dates ON day BETWEEN date - 27 AND date
    WHERE store_id IN (SELECT id FROM stores)
    GROUP BY ALL
),
complained AS (
    SELECT store_id, date AS window_end, count(DISTINCT review_id) AS valid_reviews
    FROM ($complaint_rows) JOIN reference_dates ON day BETWEEN date - 27 AND date
    GROUP BY ALL
)
SELECT store_id, window_end, transactions, ifnull(valid_reviews, 0) AS complaints,
       complaints / transactions AS complain_rate
FROM sales LEFT JOIN complained USING (store_id, window_end)
