SELECT merchant_id, date, item_name, availability_percentage, adjusted FROM ($availability_rows)
