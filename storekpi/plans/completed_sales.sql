SELECT * FROM ($sales_rows) WHERE status = 'completed' AND deleted_at IS NULL
