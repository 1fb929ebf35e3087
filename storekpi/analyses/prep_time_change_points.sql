WITH taken AS (FROM ($delivery_orders) WHERE ordered_at IS NOT NULL AND prep BETWEEN 21 AND 3600),
splits AS (
    SELECT store_id, change_day,
           count(*) FILTER (day < change_day) AS rows_before,
           count(*) FILTER (day >= change_day) AS rows_after,
           avg(prep) FILTER (day < change_day) AS mean_before,
           avg(prep) FILTER (day >= change_day) AS mean_after,
           rows_before * rows_after * (mean_after - mean_before) ^ 2 / count(*) AS strength
    FROM (SELECT DISTINCT store_id, day AS change_day FROM taken) JOIN taken USING (store_id)
    GROUP BY store_id, change_day
)
SELECT DISTINCT ON (store_id) *
FROM splits
WHERE rows_before >= 20 AND rows_after >= 20
ORDER BY store_id, strength DESC, change_day
