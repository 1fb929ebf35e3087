SELECT store_id,
       label AS month_year,
       alias AS store,
       ifnull(menu.kpi, 0) AS cmr_percentage,
       ifnull(prep.kpi, 0) AS avg_serving_time,
       ifnull(complaints.kpi, 0) AS complain_rate,
       ifnull(cancellations.kpi, 0) AS cancel_rate,
       from_date,
       until_date
FROM ($store_grid)
LEFT JOIN ($plain_unavailability_by_period) menu(label, alias, kpi) USING (label, alias)
LEFT JOIN ($prep_time_by_period) prep(label, alias, kpi) USING (label, alias)
LEFT JOIN ($complaint_rate_by_period) complaints(label, alias, kpi) USING (label, alias)
LEFT JOIN ($cancellation_rate_by_period) cancellations(label, alias, kpi) USING (label, alias)
