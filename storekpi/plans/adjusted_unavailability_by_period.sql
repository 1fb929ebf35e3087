SELECT label, store_name,
       round((1 - ifnull(avg(adjusted), 0) / 100)::DECIMAL(30, 12), 5)::DOUBLE AS cmr_percentage
FROM ($merchant_availability)
JOIN pools USING (store_id)
JOIN periods ON date BETWEEN from_date AND until_date
WHERE is_counted AND is_scored
GROUP BY ALL
