SELECT week_year, review_id, store_id
FROM ($complaint_rows) JOIN ($weekly_periods) ON day BETWEEN from_date AND until_date
