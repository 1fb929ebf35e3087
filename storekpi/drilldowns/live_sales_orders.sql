SELECT reference_external_id, store_id, ordered_at, status FROM salesorders WHERE deleted_at IS NULL
