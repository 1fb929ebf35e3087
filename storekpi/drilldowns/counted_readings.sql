SELECT merchant_id, date, item_name, availability_percentage, reason_text
FROM ($availability_rows)
WHERE is_counted
