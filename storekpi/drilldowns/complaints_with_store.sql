SELECT review_id, store_id, store_name
FROM ($complaint_rows) LEFT JOIN ($named_stores) USING (store_id)
