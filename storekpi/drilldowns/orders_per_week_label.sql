SELECT month_week || ' ' || year AS week_year, count(*) AS order_rows
FROM ($platform_rows) JOIN reference_dates ON date = day
GROUP BY ALL
