WITH taken AS (
    FROM ($merchant_orders) WHERE external_id IS NOT NULL AND ordered_at IS NOT NULL AND has_store
),
gaps AS (
    SELECT *, epoch_us(ordered_at) - epoch_us(lag(ordered_at) OVER in_order) AS gap
    FROM taken
    WHERE status = 'cancelled' AND cancel_proposer = 'merchant'
    WINDOW in_order AS (PARTITION BY store_id ORDER BY ordered_at)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY store_id ORDER BY ordered_at) AS nth
    FROM gaps
),
episodes AS (
    SELECT store_id, min(ordered_at) AS started_at, max(ordered_at) AS ended_at,
           count(DISTINCT external_id) AS cancelled_orders,
           count(DISTINCT merchant_id) AS merchant_count
    FROM numbered
    GROUP BY store_id, nth
)
SELECT *,
       (SELECT count(DISTINCT external_id) FROM taken
        WHERE taken.store_id = episodes.store_id AND status = 'completed'
          AND ordered_at BETWEEN started_at AND ended_at) AS completed_orders
FROM episodes
WHERE cancelled_orders >= 3
