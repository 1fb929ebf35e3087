WITH periods(month_year, from_date, until_date) AS ($monthly_periods),
facts AS (
    SELECT 'cancel_rate' AS kpi, store_id, day, row_number() OVER () AS event
    FROM ($merchant_orders) WHERE at_fault AND has_channel
    UNION ALL BY NAME
    SELECT 'cancel_rate' AS kpi, store_id, day, code FROM ($transaction_rows) WHERE channel_id <= 3
    UNION ALL BY NAME
    SELECT 'complain_rate' AS kpi, store_id, day, review_id AS event FROM ($complaint_rows)
    UNION ALL BY NAME
    SELECT 'complain_rate' AS kpi, store_id, day, code FROM ($transaction_rows)
),
counts AS (
    SELECT store_id, month_year, kpi, count(DISTINCT code) AS transactions,
           count(DISTINCT event) AS events
    FROM facts JOIN periods ON day BETWEEN from_date AND until_date
    WHERE store_id IN (SELECT id FROM stores)
    GROUP BY ALL
),
compared AS (
    SELECT *, transactions * sum(events) OVER peers / sum(transactions) OVER peers AS expected
    FROM counts
    WHERE transactions > 0
    WINDOW peers AS (PARTITION BY month_year, kpi)
)
SELECT *,
       sign(events - expected) * sqrt(2 * abs(
           expected - events + CASE WHEN events > 0 THEN events * ln(events / expected) ELSE 0 END
       )) AS z_score
FROM compared
WHERE abs(z_score) >= 2.5
