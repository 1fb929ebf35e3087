WITH observed AS (SELECT DISTINCT * FROM ($monthly_report) WHERE avg_serving_time > 0),
ranked AS (
    SELECT store, month_year, kpi, figure,
           rank() OVER (PARTITION BY kpi ORDER BY figure)
               + (count(*) OVER (PARTITION BY kpi, figure) - 1) / 2 AS mean_rank
    FROM (UNPIVOT observed ON avg_serving_time, cancel_rate, cmr_percentage, complain_rate
          INTO NAME kpi VALUE figure)
),
pairs(kpi_a, kpi_b) AS (
    VALUES ('avg_serving_time', 'cancel_rate'), ('avg_serving_time', 'cmr_percentage'),
           ('avg_serving_time', 'complain_rate'), ('cancel_rate', 'cmr_percentage'),
           ('cancel_rate', 'complain_rate'), ('cmr_percentage', 'complain_rate')
)
SELECT kpi_a, kpi_b, count(a.figure) AS observations,
       nullif(corr(a.figure, b.figure), 'NaN'::DOUBLE) AS pearson,
       nullif(corr(a.mean_rank, b.mean_rank), 'NaN'::DOUBLE) AS spearman
FROM pairs
LEFT JOIN ranked a ON a.kpi = kpi_a
LEFT JOIN ranked b ON b.kpi = kpi_b AND b.store = a.store AND b.month_year = a.month_year
GROUP BY ALL
