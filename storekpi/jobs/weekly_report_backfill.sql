WITH weeks AS (
    SELECT year AS report_year, month_week || ' ' || year AS week_year,
           min(first_day_of_month) AS first_day, min(last_day_of_iso_week) AS last_day
    FROM reference_dates
    WHERE date < DATE '2026-02-01'
    GROUP BY ALL
),
periods(label, from_date, until_date) AS (SELECT week_year, first_day, last_day FROM weeks),
pools AS ($named_stores)
SELECT report_year, report.* FROM ($weekly_lines) report JOIN weeks USING (week_year)
