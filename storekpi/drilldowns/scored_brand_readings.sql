SELECT merchant_id, date, item_name, availability_percentage, brand_id
FROM ($merchant_availability)
WHERE is_scored
