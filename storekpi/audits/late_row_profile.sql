WITH delays AS (
    SELECT *, timezone('Asia/Jakarta', synced_at)::DATE AS sync_day, sync_day - day AS delay
    FROM ($fact_days)
    WHERE day IS NOT NULL
)
SELECT source_table,
       date_trunc('month', day)::DATE AS month_start,
       count(*) AS row_count,
       count(*) FILTER (delay > 1) AS over_1_day,
       count(*) FILTER (delay > 7) AS over_7_days,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay_days,
       max(sync_day) AS last_sync_day
FROM delays
GROUP BY ALL
