SELECT * FROM ($completed_sales)
WHERE channel_id BETWEEN 1 AND 3 AND till > 20 AND ordered_at IS NOT NULL
