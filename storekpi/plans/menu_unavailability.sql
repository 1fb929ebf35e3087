WITH $monthly_scope
SELECT * FROM ($plain_unavailability_by_period) kpi(month_year)
