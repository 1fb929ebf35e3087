SELECT times.* FROM ($avg_prep_time) AS times JOIN ($weekly_periods) USING (week_year)
ORDER BY store_name NULLS FIRST, until_date, from_date
