SELECT store_id, week_year, count(*) AS order_count, avg(prep) AS avg_prep_seconds
FROM ($delivery_orders) JOIN ($weekly_periods) ON day BETWEEN from_date AND until_date
WHERE prep IS NOT NULL
GROUP BY ALL
