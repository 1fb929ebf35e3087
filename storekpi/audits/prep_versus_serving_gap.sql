SELECT channel_id,
       if(till < 420, '< 7 menit', if(till > 840, '> 14 menit', '7-14 menit')) AS till_range,
       if(prep < 420, '< 7 menit', if(prep > 840, '> 14 menit', '7-14 menit')) AS platform_range,
       count(*) AS pair_count,
       avg(till - prep) AS mean_gap_seconds,
       median(till - prep) AS median_gap_seconds
FROM ($completed_sales) JOIN ($platform_rows) ON external_id = code
WHERE channel_id BETWEEN 1 AND 3 AND till > 20 AND prep > 20
GROUP BY ALL
