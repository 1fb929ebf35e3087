SELECT * EXCLUDE (store_id) FROM ($weekly_store_grid)
ORDER BY store NULLS FIRST, until_date, from_date
