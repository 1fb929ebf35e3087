SELECT * FROM ($availability_rows)
WHERE merchant_id IS NOT NULL AND date IS NOT NULL AND item_name IS NOT NULL
  AND availability IS NOT NULL
