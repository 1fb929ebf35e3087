SELECT week_year, store_name, trx_count_wide AS trx_count FROM ($transaction_counts)
