WITH RECURSIVE store_labels AS (
    SELECT id, translate(trim(unnest([name, alternative_name]), ' '),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS label
    FROM stores
),
links AS (
    SELECT a.id AS reached, b.id AS linked
    FROM store_labels a JOIN store_labels b USING (label)
    WHERE label <> ''
),
reach(store_id, reached) AS (
    SELECT id, id FROM stores
    UNION
    SELECT store_id, linked FROM reach JOIN links USING (reached)
),
members AS (
    SELECT store_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
),
sales AS (
    SELECT group_id, count(DISTINCT code) AS codes
    FROM ($transaction_rows) JOIN members USING (store_id)
    GROUP BY ALL
)
SELECT members.*, ifnull(codes, 0) AS group_transactions
FROM members LEFT JOIN sales USING (group_id)
