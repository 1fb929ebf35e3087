SELECT store_id, count(DISTINCT code) AS transactions FROM ($transaction_rows) GROUP BY ALL
