WITH states AS (
    SELECT *, (is_valid_complaint, review_category, reviewed_at, store_id) AS state,
           (is_valid_complaint AND review_category = 'warning') IS TRUE AS complains
    FROM reviews
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, synced_at
        ORDER BY is_valid_complaint DESC NULLS LAST, review_category DESC NULLS LAST,
                 reviewed_at DESC NULLS LAST, store_id DESC NULLS LAST
    )
), changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY synced_at)
)
SELECT id AS review_id, row_number() OVER in_order AS version_number,
       is_valid_complaint, review_category, reviewed_at, store_id,
       synced_at AS valid_from, lead(synced_at) OVER in_order AS valid_to,
       lag(complains, 1, false) OVER in_order AND NOT complains AS withdrawn
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY synced_at)
