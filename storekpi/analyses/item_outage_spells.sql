WITH days AS (
    SELECT merchant_id, item_name, date,
           first(availability ORDER BY synced_at DESC, availability) AS level
    FROM ($item_readings)
    GROUP BY ALL
),
outages AS (
    SELECT *,
           max(level) OVER (item RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS day_before,
           max(level) OVER (item RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS day_after
    FROM days
    WINDOW item AS (PARTITION BY merchant_id, item_name ORDER BY date - DATE '1970-01-01')
    QUALIFY level = 0
),
starts AS (FROM outages WHERE day_before IS DISTINCT FROM 0),
ends AS (FROM outages WHERE day_after IS DISTINCT FROM 0)
SELECT starts.merchant_id, starts.item_name, starts.date AS start_day, ends.date AS end_day,
       end_day - start_day + 1 AS spell_days, (ends.day_after > 0) IS TRUE AS recovered
FROM starts
ASOF JOIN ends ON ends.merchant_id = starts.merchant_id AND ends.item_name = starts.item_name
    AND starts.date <= ends.date
