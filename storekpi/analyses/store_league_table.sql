WITH timed AS (
    SELECT store_id, month_start, count(prep) AS timed_orders, avg(prep) AS avg_prep_seconds
    FROM ($delivery_orders)
    WHERE ordered_at IS NOT NULL
    GROUP BY ALL
),
cancelled AS (
    SELECT store_id, month_start, count(*) AS cancellations
    FROM ($merchant_orders) WHERE at_fault GROUP BY ALL
),
complained AS (
    SELECT store_id, date_trunc('month', day)::DATE AS month_start,
           count(DISTINCT review_id) AS complaints
    FROM ($complaint_rows) GROUP BY ALL
),
scores AS (
    SELECT store_id, month_start, avg_prep_seconds,
           ifnull(cancellations, 0) / timed_orders AS cancellations_per_order,
           ifnull(complaints, 0) / timed_orders AS complaints_per_order,
           rank() OVER (PARTITION BY month_start ORDER BY avg_prep_seconds)
               + rank() OVER (PARTITION BY month_start ORDER BY cancellations_per_order)
               + rank() OVER (PARTITION BY month_start ORDER BY complaints_per_order) AS rank_sum
    FROM timed
    LEFT JOIN cancelled USING (store_id, month_start)
    LEFT JOIN complained USING (store_id, month_start)
    WHERE timed_orders >= 10
),
league AS (SELECT *, rank() OVER (PARTITION BY month_start ORDER BY rank_sum) AS place FROM scores)
SELECT league.*, prior.place - league.place AS places_gained
FROM league
LEFT JOIN league prior ON prior.store_id = league.store_id
    AND prior.month_start + INTERVAL 1 MONTH = league.month_start
