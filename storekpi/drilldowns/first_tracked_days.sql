SELECT merchant_id, min(date) AS first_day FROM mar_items GROUP BY ALL
