SELECT week_year, store_name, trx_count FROM ($transaction_counts) WHERE trx_count IS NOT NULL
