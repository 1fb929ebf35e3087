SELECT month_name_year AS month_year,
       min(first_day_of_month) AS from_date,
       min(last_day_of_month) AS until_date
FROM reference_dates
WHERE year = 2025 AND date < DATE '2025-12-31'
GROUP BY ALL
