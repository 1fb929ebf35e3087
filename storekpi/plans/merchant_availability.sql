SELECT *, has_brand AND brand_id NOT IN (26, 27, 30) AS is_scored
FROM ($availability_rows) JOIN ($known_merchants) USING (merchant_id)
