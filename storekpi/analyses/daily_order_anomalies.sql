WITH days AS (
    SELECT store_id, local_at::DATE AS date, count(*) AS taken
    FROM ($completed_sales)
    WHERE ordered_at IS NOT NULL AND store_id IN (SELECT id FROM stores)
    GROUP BY ALL
),
series AS (
    SELECT store_id, date AS local_day, ifnull(taken, 0) AS order_count
    FROM (SELECT store_id, min(date) AS opened, max(date) AS closed FROM days GROUP BY ALL)
    JOIN reference_dates ON date BETWEEN opened AND closed
    LEFT JOIN days USING (store_id, date)
),
judged AS (
    SELECT series.*, median(earlier.order_count) AS usual_count,
           mad(earlier.order_count::DOUBLE) AS spread
    FROM series
    JOIN series earlier ON earlier.store_id = series.store_id
        AND isodow(earlier.local_day) = isodow(series.local_day)
        AND series.local_day - earlier.local_day BETWEEN 7 AND 56
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT *, if(order_count > usual_count, 'high', 'low') AS direction
FROM judged
WHERE abs(order_count - usual_count) >= 4 AND abs(order_count - usual_count) > 4 * spread
