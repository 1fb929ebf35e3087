WITH losses AS (
    SELECT brand_id, month_start,
           CASE WHEN mar_reason_id IS NULL THEN 'none'
                WHEN NOT has_reason THEN 'unknown'
                WHEN is_counted THEN 'counted'
                ELSE 'other' END AS reason_kind,
           reason_text,
           count(*) AS row_count,
           sum(1 - availability / 100) AS lost_item_days
    FROM ($merchant_availability)
    WHERE date IS NOT NULL AND availability >= 0 AND availability < 100 AND has_brand
    GROUP BY ALL
)
SELECT *,
       lost_item_days / sum(lost_item_days) OVER (PARTITION BY brand_id, month_start) AS lost_share
FROM losses
