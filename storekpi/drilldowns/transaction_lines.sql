SELECT code AS external_id, store_id, brand_id, channel_id, ordered_at FROM ($transaction_rows)
