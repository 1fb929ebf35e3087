SELECT reference_external_id, store_id, strftime(local_at, '%H:%M:%S.%f') AS local_time
FROM ($sales_rows)
