SELECT * FROM ($platform_rows) JOIN ($known_merchants) USING (merchant_id)
