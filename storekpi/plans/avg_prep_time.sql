WITH $weekly_scope
SELECT * FROM ($prep_time_by_period) kpi(week_year)
