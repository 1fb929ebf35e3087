SELECT reference_external_id, store_id, ordered_at, timezone('UTC', accepted_at) AS accepted_at,
       timezone('UTC', ready_at) AS ready_at
FROM salesorders
