WITH $weekly_scope
SELECT * FROM ($slow_share_by_period) kpi(week_year, store)
