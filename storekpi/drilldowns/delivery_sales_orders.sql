SELECT reference_external_id, store_id, name AS channel
FROM salesorders LEFT JOIN channels ON id = channel_id
WHERE id BETWEEN 1 AND 3
