WITH matched AS (
    SELECT sale.*,
           (SELECT count(*) FROM salesorder_brands WHERE reference_external_id = code) AS lines,
           (SELECT list(coalesce(till, kitchen_preparation_duration))
            FROM platform_orders WHERE external_id = code) AS times
    FROM ($sales_rows) sale
),
judged AS (
    SELECT store_id,
           lines * len([seconds FOR seconds IN times IF seconds > 20]) AS weight,
           CASE WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed'
                WHEN deleted_at IS NOT NULL THEN 'deleted'
                WHEN (channel_id IN (SELECT id FROM channels WHERE id BETWEEN 1 AND 3)) IS NOT TRUE
                    THEN 'other_channel'
                WHEN lines = 0 THEN 'no_brand_row'
                WHEN times IS NULL THEN 'no_platform_order'
                WHEN list_max(times) IS NULL THEN 'no_duration'
                WHEN list_max(times) <= 20 THEN 'too_short'
                ELSE 'kept' END AS outcome
    FROM matched
)
SELECT store_id, outcome, count(*) AS sales_rows,
       sum(if(outcome = 'kept', weight, 0))::BIGINT AS servings
FROM judged
GROUP BY ALL
