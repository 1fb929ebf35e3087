WITH $monthly_scope,
cells AS (
    UNPIVOT ($monthly_lines)
    ON cmr_percentage, avg_serving_time, complain_rate, cancel_rate INTO NAME kpi VALUE figure
)
PIVOT (SELECT store_id, store, kpi, figure, strftime(from_date, 'm%m') AS heading FROM cells)
ON heading IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
USING max(figure)
