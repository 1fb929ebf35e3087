WITH listings AS (
    SELECT store_id, brand_id, item_name, date AS local_day, channel_id,
           bool_and(availability = 0) AS is_off, bool_and(availability >= 100) AS is_on
    FROM ($item_readings) JOIN ($known_merchants) USING (merchant_id)
    WHERE store_id IS NOT NULL AND brand_id IS NOT NULL AND channel_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, brand_id, item_name, local_day,
       string_agg(channel_id, ',' ORDER BY channel_id) FILTER (is_off) AS off_channels,
       string_agg(channel_id, ',' ORDER BY channel_id) FILTER (is_on) AS on_channels
FROM listings
GROUP BY store_id, brand_id, item_name, local_day
HAVING bool_or(is_off) AND bool_or(is_on)
