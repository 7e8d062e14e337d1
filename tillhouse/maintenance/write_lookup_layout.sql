WITH wide AS (
    SELECT * EXCLUDE (gender, product_price, supplier_name, store_id, store_name, supplier_id)
    FROM ${backfill_wide_table}
), wanted AS (SELECT * FROM order_lines WHERE COLUMNS(*) IS NOT NULL ORDER BY order_id DESC, line_no DESC LIMIT 1)
SELECT 'customer_id' AS lookup, * FROM wide SEMI JOIN wanted USING (customer_id)
UNION ALL SELECT 'product_id', * FROM wide SEMI JOIN wanted USING (product_id)
UNION ALL SELECT 'time_id', * FROM wide SEMI JOIN wanted USING (time_id)
UNION ALL SELECT 'order_date', * FROM wide SEMI JOIN wanted USING (order_date)
