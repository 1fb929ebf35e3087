SELECT month_week || ' ' || year AS week_year,
       min(first_day_of_month) AS from_date,
       min(last_day_of_iso_week) AS until_date
FROM reference_dates
WHERE year = 2025 AND date < DATE '2025-12-31'
GROUP BY ALL
