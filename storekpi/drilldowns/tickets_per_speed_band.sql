SELECT store_id,
       CASE WHEN till IS NULL THEN 'unknown'
            WHEN till > 840 THEN '> 14 menit'
            WHEN till >= 420 THEN '7-14 menit'
            ELSE '< 7 menit' END AS serving_time_range,
       count(*) AS tickets
FROM ($sales_rows)
GROUP BY ALL
