SELECT *
FROM platform_orders
WHERE external_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY external_id
    ORDER BY synced_at DESC, ordered_at DESC NULLS LAST, merchant_id DESC NULLS LAST,
             status DESC NULLS LAST, kitchen_preparation_duration DESC NULLS LAST,
             cancel_proposer DESC NULLS LAST, cancel_reason DESC NULLS LAST
)
