WITH menu AS (
    SELECT store_id, label, 1 - avg(adjusted) / 100 AS unavailability
    FROM ($merchant_availability) JOIN periods ON date BETWEEN from_date AND until_date
    WHERE is_counted AND is_scored
    GROUP BY ALL
),
prep_times AS (
    SELECT store_id, label, avg(prep) AS avg_prep_seconds
    FROM ($delivery_orders) JOIN periods ON day BETWEEN from_date AND until_date
    GROUP BY ALL
),
sales AS (
    SELECT store_id, label, count(DISTINCT code) AS online,
           nullif(count(DISTINCT code) FILTER (channel_id <= 3), 0) AS delivered
    FROM ($transaction_rows) JOIN periods ON day BETWEEN from_date AND until_date
    GROUP BY ALL
),
complained AS (
    SELECT store_id, label, count(DISTINCT review_id) AS complaints
    FROM ($complaint_rows) JOIN periods ON day BETWEEN from_date AND until_date
    GROUP BY ALL
),
cancelled AS (
    SELECT store_id, label, count(*) AS cancellations
    FROM ($merchant_orders) JOIN periods ON day BETWEEN from_date AND until_date
    WHERE at_fault AND has_channel
    GROUP BY ALL
),
served AS (
    SELECT store_id, label,
           count(DISTINCT code) FILTER (serving_time > 840) / count(DISTINCT code) AS slow_share
    FROM ($servings) JOIN periods ON local_at::DATE BETWEEN from_date AND until_date
    GROUP BY ALL
)
SELECT store_id, label AS week_year, unavailability, avg_prep_seconds,
       ifnull(complaints, 0) / online AS complain_rate,
       ifnull(cancellations, 0) / delivered AS cancel_rate,
       slow_share
FROM ($store_grid)
LEFT JOIN menu USING (store_id, label)
LEFT JOIN prep_times USING (store_id, label)
LEFT JOIN sales USING (store_id, label)
LEFT JOIN complained USING (store_id, label)
LEFT JOIN cancelled USING (store_id, label)
LEFT JOIN served USING (store_id, label)
