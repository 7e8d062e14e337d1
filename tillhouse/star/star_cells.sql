-- Every value of the star's six tables as text, one row per table, key and column. Null is written as a lone dash.
WITH facts AS MATERIALIZED (SELECT * FROM ${named_sales} LEFT JOIN customer_master USING (customer_id)), members AS (
    SELECT 'fact_sales' AS table_name, order_id AS member_id, line_no, total_sales,
           ['customer_id', 'order_date', 'product_id', 'quantity_ordered', 'store_id', 'supplier_id', 'total_sales']
               AS names,
           [customer_id::TEXT, order_date::TEXT, product_id::TEXT, quantity_ordered::TEXT, store_id::TEXT,
            supplier_id::TEXT, total_sales::TEXT] AS cells
    FROM facts
    UNION SELECT 'dim_customer', customer_id, NULL, NULL, ['customer_name', 'gender'],
                 [customer_name, gender] FROM facts
    UNION SELECT 'dim_product', product_id, NULL, NULL, ['product_name', 'product_price'],
                 [product_name, product_price::TEXT] FROM facts
    UNION SELECT 'dim_supplier', supplier_id, NULL, NULL, ['supplier_name'], [supplier_name] FROM facts
    UNION SELECT 'dim_store', store_id, NULL, NULL, ['store_name'], [store_name] FROM facts
    UNION SELECT 'dim_time', order_id, NULL, NULL, ['time_id', 'order_date', 'year', 'month', 'day'],
                 [time_id::TEXT, order_date::TEXT, year::TEXT, month::TEXT, day::TEXT] FROM ${load_time_dimension}
)
SELECT table_name, member_id, line_no, total_sales, unnest(names) AS name, coalesce('=' || unnest(cells), '-') AS cell
FROM members
WHERE member_id IS NOT NULL
