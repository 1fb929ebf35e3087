SELECT unnest((SELECT list(label) FROM periods)) AS label, store_name, pct
FROM (
    SELECT store_name, avg((serving_time > 840)::INT) AS pct
    FROM ($servings) LEFT JOIN pools USING (store_id)
    GROUP BY ALL
)
