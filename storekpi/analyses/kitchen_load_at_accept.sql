WITH tickets AS (
    SELECT DISTINCT store_id, code, accepted_at, ready_at, till
    FROM ($completed_sales)
    WHERE till > 20 AND store_id IN (SELECT id FROM stores)
),
loads AS (
    -- A ticket is open at its own acceptance, hence the minus one.
    SELECT own.*, count(*) - 1 AS open_tickets
    FROM tickets own
    JOIN tickets other ON other.store_id = own.store_id
        AND other.accepted_at <= own.accepted_at AND other.ready_at > own.accepted_at
    GROUP BY ALL
)
SELECT store_id, open_tickets, count(*) AS ticket_count, avg(till) AS avg_serving_seconds,
       avg((till > 840)::INT) AS slow_share
FROM loads
GROUP BY ALL
