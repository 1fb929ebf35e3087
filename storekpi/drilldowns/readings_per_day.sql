SELECT date AS local_day, count(*) AS readings FROM mar_items GROUP BY ALL
