SELECT store_id, count(*) AS tickets, count(*) FILTER (till > 840) AS slow_tickets
FROM ($timed_sales)
GROUP BY ALL
