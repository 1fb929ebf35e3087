WITH steps AS (
    SELECT store_id, month_start, availability, adjusted, is_counted,
           is_counted AND is_scored AS is_weekly
    FROM ($merchant_availability)
    WHERE date IS NOT NULL AND has_store
)
SELECT store_id, month_start,
       1 - ifnull(avg(availability), 0) / 100 AS all_reasons,
       if(bool_or(is_counted), 1 - ifnull(avg(availability) FILTER (is_counted), 0) / 100, NULL)
           AS monthly_rule,
       if(bool_or(is_weekly), 1 - ifnull(avg(availability) FILTER (is_weekly), 0) / 100, NULL)
           AS without_brands,
       if(bool_or(is_weekly), 1 - ifnull(avg(adjusted) FILTER (is_weekly), 0) / 100, NULL)
           AS weekly_rule
FROM steps
GROUP BY store_id, month_start
