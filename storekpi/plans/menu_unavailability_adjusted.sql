WITH $weekly_scope
SELECT * FROM ($adjusted_unavailability_by_period) kpi(week_year)
