SELECT day AS local_day, count(*) AS order_rows FROM ($platform_rows) GROUP BY ALL
