SELECT reference_external_id, store_id, till AS serving_seconds FROM ($sales_rows)
