SELECT week_year,
       count(*) FILTER (source_table = 'mar_items') AS mar_items,
       count(*) FILTER (source_table = 'platform_orders') AS platform_orders,
       count(*) FILTER (source_table = 'salesorders') AS salesorders,
       count(*) FILTER (source_table = 'salesorder_brands') AS salesorder_brands,
       count(*) FILTER (source_table = 'reviews') AS reviews
FROM ($single_weeks) LEFT JOIN ($fact_days) ON day BETWEEN from_date AND until_date
GROUP BY ALL
