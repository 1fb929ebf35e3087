SELECT id AS review_id, store_id, reviewed_at, timezone('Asia/Jakarta', reviewed_at)::DATE AS day
FROM reviews
WHERE is_valid_complaint AND review_category = 'warning'
