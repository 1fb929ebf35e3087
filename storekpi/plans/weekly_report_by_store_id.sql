WITH $weekly_scope
SELECT * FROM ($store_kpis)
