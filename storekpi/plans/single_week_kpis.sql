WITH periods(label, from_date, until_date) AS ($single_weeks)
SELECT * FROM ($store_kpis)
