WITH $monthly_scope
SELECT * EXCLUDE (store_id) FROM ($monthly_lines)
