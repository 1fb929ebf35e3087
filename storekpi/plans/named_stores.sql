SELECT id AS store_id, alternative_name AS alias, coalesce(alternative_name, name) AS store_name,
       is_online_sales
FROM stores
