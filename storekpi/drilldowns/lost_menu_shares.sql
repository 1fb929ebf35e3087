SELECT merchant_id, date, item_name, availability_percentage,
       1 - availability_percentage / 100 AS lost_share
FROM mar_items
