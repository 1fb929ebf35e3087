WITH $monthly_scope
SELECT * FROM ($complaint_rate_by_period) kpi(month_year)
