SELECT review_id, store_id, reviewed_at FROM ($complaint_rows)
