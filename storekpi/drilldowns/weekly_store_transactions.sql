WITH $weekly_scope
SELECT store_id, label AS week_year, trx_count_wide AS transactions
FROM ($store_grid) LEFT JOIN ($transactions_by_period) sales(label, alias) USING (label, alias)
