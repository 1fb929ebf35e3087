WITH $weekly_scope
SELECT * FROM ($cancellation_rate_by_period) kpi(week_year)
