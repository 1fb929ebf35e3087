SELECT store_id, month_start,
       count(*) FILTER (excused) AS excused_rows,
       count(*) FILTER (NOT excused) AS cancellations,
       count(*) FILTER (at_fault) AS store_fault_rows
FROM ($cancelled_orders)
WHERE ordered_at IS NOT NULL AND has_store AND has_channel
GROUP BY ALL
