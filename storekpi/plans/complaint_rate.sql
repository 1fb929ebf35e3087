WITH $weekly_scope
SELECT * FROM ($complaint_rate_by_period) kpi(week_year)
