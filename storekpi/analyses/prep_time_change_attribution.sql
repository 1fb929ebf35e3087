WITH months AS (
    SELECT month_start, store_id, avg(prep) AS mean,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS weight
    FROM ($delivery_orders)
    WHERE ordered_at IS NOT NULL AND prep IS NOT NULL
    GROUP BY month_start, store_id
),
prior AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM months),
pairs AS (
    SELECT month_start, store_id,
           ifnull(prior.weight, 0) AS w0, ifnull(prior.mean, months.mean) AS m0,
           ifnull(months.weight, 0) AS w1, ifnull(months.mean, prior.mean) AS m1
    FROM months FULL JOIN prior USING (month_start, store_id)
)
SELECT month_start, store_id, (m1 - m0) * (w0 + w1) / 2 AS speed_effect,
       (w1 - w0) * (m0 + m1) / 2 AS mix_effect
FROM pairs
WHERE month_start IN (SELECT month_start FROM months INTERSECT SELECT month_start FROM prior)
