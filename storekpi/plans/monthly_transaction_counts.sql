WITH $monthly_scope
SELECT * FROM ($transactions_by_period) kpi(month_year)
