WITH seen AS (
    SELECT external_id, min(synced_at) AS first_seen_at,
           epoch_us(min(synced_at)) + 86400000000 AS deadline
    FROM platform_orders
    WHERE status = 'completed' AND external_id IS NOT NULL
    GROUP BY ALL
),
booked AS (
    SELECT reference_external_id AS external_id, min(synced_at) AS booked_at
    FROM salesorders
    GROUP BY ALL
),
arrivals AS (SELECT synced_at FROM platform_orders UNION ALL SELECT synced_at FROM salesorders)
SELECT external_id, first_seen_at, booked_at
FROM seen LEFT JOIN booked USING (external_id)
WHERE (booked_at IS NULL OR epoch_us(booked_at) > deadline)
  AND deadline < (SELECT epoch_us(max(synced_at)) FROM arrivals)
