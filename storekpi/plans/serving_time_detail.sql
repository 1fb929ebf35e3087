SELECT local_at::DATE AS date,
       store_name AS store,
       code AS external_id,
       (SELECT name FROM channels WHERE id = channel_id) AS channels,
       (SELECT name FROM brands WHERE id = brand_id) AS brands,
       hour(local_at) AS group_hours,
       strftime(local_at, '%H:%M:%S.%f') AS jam_order,
       serving_time,
       if(serving_time < 420, '< 7 menit', if(serving_time > 840, '> 14 menit', '7-14 menit'))
           AS serving_time_range
FROM ($servings) LEFT JOIN ($named_stores) USING (store_id)
