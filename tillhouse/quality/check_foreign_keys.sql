WITH transactions AS (
    SELECT *, 'order_lines' AS source_table FROM order_lines
    UNION ALL BY NAME SELECT *, 'transaction_feed' AS source_table FROM transaction_feed
), orphans AS (
    SELECT *, 'product_id' AS key_column, product_id AS missing_id
    FROM transactions ANTI JOIN product_master USING (product_id)
    UNION ALL SELECT *, 'customer_id', customer_id FROM transactions ANTI JOIN customer_master USING (customer_id)
)
SELECT source_table, key_column, missing_id, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
