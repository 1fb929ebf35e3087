SELECT month_week || ' ' || year AS week_year, min(date) AS from_date, max(date) AS until_date
FROM reference_dates
WHERE year = 2025
GROUP BY month_week, year
HAVING min(date) < DATE '2025-12-31'
