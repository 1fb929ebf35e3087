WITH months AS (
    SELECT store_id, date_trunc('month', local_at)::DATE AS month_start, count(*) AS order_count,
           list_sort(list(till)) AS times
    FROM ($timed_sales)
    WHERE store_id IN (SELECT id FROM stores)
    GROUP BY ALL
)
SELECT store_id, month_start, order_count,
       times[(50 * order_count + 99) // 100] AS p50_seconds,
       times[(90 * order_count + 99) // 100] AS p90_seconds,
       times[(99 * order_count + 99) // 100] AS p99_seconds,
       list_avg([till FOR till IN times IF till <= p90_seconds]) AS trimmed_mean_seconds
FROM months
