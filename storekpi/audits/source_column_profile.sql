WITH cells AS (
    SELECT 'mar_items' AS source_table, * FROM (SELECT COLUMNS(*)::VARCHAR FROM mar_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'platform_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM platform_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'salesorders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM salesorders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'salesorder_brands', * FROM (SELECT COLUMNS(*)::VARCHAR FROM salesorder_brands)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM reviews)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT table_name AS source_table, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN
        ('mar_items', 'platform_orders', 'salesorders', 'salesorder_brands', 'reviews')
)
SELECT source_table, column_name,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       if(is_text, count(*) FILTER (cell LIKE ' %' OR cell LIKE '% '), NULL) AS padded_count,
       if(is_text, max(length(cell)), NULL) AS max_length
FROM declared LEFT JOIN cells USING (source_table, column_name)
GROUP BY source_table, column_name, is_text
