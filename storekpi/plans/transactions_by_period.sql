SELECT label, store_name,
       nullif(count(DISTINCT code) FILTER (channel_id <= 3), 0) AS trx_count,
       count(DISTINCT code) AS trx_count_wide
FROM ($transaction_rows)
JOIN pools USING (store_id)
JOIN periods ON day BETWEEN from_date AND until_date
GROUP BY ALL
