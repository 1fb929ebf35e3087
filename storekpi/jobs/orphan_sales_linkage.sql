WITH sales AS (FROM salesorders WHERE deleted_at IS NULL),
orphans AS MATERIALIZED (
    SELECT *, row_number() OVER () AS orphan,
           translate(trim(reference_external_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM (
        SELECT DISTINCT reference_external_id, store_id, channel_id, sales.ordered_at
        FROM sales ANTI JOIN platform_orders ON reference_external_id = external_id
        WHERE channel_id IN (1, 2, 3)
    )
), free AS (
    SELECT external_id, store_id, channel_id, ordered_at,
           translate(trim(external_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM (FROM platform_orders ANTI JOIN sales ON reference_external_id = external_id)
    LEFT JOIN merchants ON merchants.id = merchant_id
    WHERE external_id IS NOT NULL
), pairs AS (
    -- A code pair ranks like a time pair with a gap of -1.
    SELECT orphan, external_id, min(gap) AS gap
    FROM (
        SELECT orphan, external_id, -1 AS gap FROM orphans JOIN free USING (tidy)
        UNION ALL
        SELECT orphan, external_id, abs(epoch_us(orphans.ordered_at) - epoch_us(free.ordered_at))
        FROM orphans JOIN free USING (store_id, channel_id)
    )
    WHERE gap <= 300000000
    GROUP BY ALL
), links AS (
    FROM pairs
    QUALIFY count(*) OVER (PARTITION BY orphan ORDER BY gap) = 1
        AND count(*) OVER (PARTITION BY external_id ORDER BY gap) = 1
)
SELECT reference_external_id, store_id, channel_id, ordered_at, external_id,
       CASE WHEN gap < 0 THEN 'code'
            WHEN gap >= 0 THEN 'time'
            WHEN orphan IN (SELECT orphan FROM pairs) THEN 'ambiguous'
            ELSE 'none' END AS outcome
FROM orphans LEFT JOIN links USING (orphan)
