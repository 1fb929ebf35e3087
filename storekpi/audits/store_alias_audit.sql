WITH named AS ($named_stores),
sales AS (SELECT store_id, store_name, code FROM ($transaction_rows) JOIN named USING (store_id)),
pooled AS (
    SELECT store_id,
           (SELECT count(*) FROM named member WHERE member.store_name = own.alias) AS pool_size,
           EXISTS (FROM named member WHERE member.store_name = own.alias AND member.alias IS NULL)
               AS clashes,
           (SELECT count(DISTINCT code) FROM sales WHERE sales.store_id = own.store_id)
               AS own_transactions,
           (SELECT count(DISTINCT code) FROM sales WHERE sales.store_name = own.alias)
               AS pooled_transactions
    FROM named own
    WHERE is_online_sales
)
SELECT store_id,
       CASE WHEN pool_size = 0 THEN 'no_alias'
            WHEN clashes THEN 'name_clash'
            WHEN pool_size > 1 THEN 'shared_alias'
            ELSE 'ok' END AS issue,
       pool_size, own_transactions, pooled_transactions
FROM pooled
