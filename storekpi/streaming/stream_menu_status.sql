SELECT merchant_id, item_name, date AS status_day, availability_percentage, mar_reason_id,
       max(date) FILTER (availability > 0) OVER (PARTITION BY merchant_id, item_name)
           AS last_available_day
FROM ($item_readings)
QUALIFY 1 = row_number() OVER (
    PARTITION BY merchant_id, item_name
    ORDER BY date DESC, synced_at DESC, availability, mar_reason_id NULLS LAST
)
