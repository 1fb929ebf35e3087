SELECT store_id, store_name AS store, alias AS alternative_name FROM ($named_stores)
