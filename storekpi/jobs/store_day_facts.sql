WITH measures AS (
    SELECT store_id, day, count(prep) AS prep_count, sum(prep) AS prep_seconds
    FROM ($delivery_orders) GROUP BY ALL
    UNION ALL BY NAME
    SELECT store_id, day, count(*) AS cancellations
    FROM ($merchant_orders) WHERE at_fault AND has_channel GROUP BY ALL
    UNION ALL BY NAME
    SELECT store_id, day, count(DISTINCT code) FILTER (channel_id <= 3) AS transactions,
           count(DISTINCT code) AS transactions_wide
    FROM ($transaction_rows) GROUP BY ALL
    UNION ALL BY NAME
    SELECT store_id, day, count(DISTINCT review_id) AS complaints
    FROM ($complaint_rows) GROUP BY ALL
    UNION ALL BY NAME
    SELECT store_id, date AS day, count(availability) AS availability_count,
           sum(availability) AS availability_sum
    FROM ($merchant_availability) WHERE is_counted GROUP BY ALL
),
days AS (
    SELECT store_id, day AS local_day,
           ifnull(sum(COLUMNS(* EXCLUDE (store_id, day, availability_sum))), 0)::BIGINT,
           ifnull(sum(availability_sum), 0) AS availability_sum
    FROM measures
    WHERE day IS NOT NULL AND store_id IN (SELECT id FROM stores)
    GROUP BY store_id, day
)
SELECT * FROM days
WHERE prep_count + cancellations + transactions_wide + complaints + availability_count > 0
