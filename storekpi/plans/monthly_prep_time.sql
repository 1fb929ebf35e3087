WITH $monthly_scope
SELECT * FROM ($prep_time_by_period) kpi(month_year)
