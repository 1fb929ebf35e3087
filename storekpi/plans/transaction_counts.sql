WITH $weekly_scope
SELECT * FROM ($transactions_by_period) kpi(week_year)
