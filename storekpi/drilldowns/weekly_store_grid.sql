WITH $weekly_scope
SELECT store_id, display_name AS store, label AS week_year, from_date, until_date FROM ($store_grid)
