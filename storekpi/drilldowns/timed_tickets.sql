SELECT store_id, channel_id, ordered_at, till AS serving_seconds FROM ($timed_sales)
