SELECT reference_external_id, store_id, local_at FROM ($sales_rows)
