SELECT store_id, alias, store_name AS display_name,
       unnest((SELECT list(periods) FROM periods), recursive := true)
FROM ($named_stores)
WHERE is_online_sales
