WITH $monthly_scope
SELECT * FROM ($cancellation_rate_by_period) kpi(month_year)
