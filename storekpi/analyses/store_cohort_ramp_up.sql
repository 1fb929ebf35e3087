WITH taken AS (
    SELECT *, min(month_start) OVER (PARTITION BY store_id) AS cohort_month
    FROM ($delivery_orders)
    WHERE ordered_at IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT store_id) AS cohort_stores FROM taken GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month_start) AS months_open, cohort_stores,
       count(DISTINCT store_id) AS active_stores,
       count(*) / count(DISTINCT store_id) AS orders_per_store,
       avg(prep) AS avg_prep_seconds
FROM taken JOIN cohorts USING (cohort_month)
GROUP BY ALL
