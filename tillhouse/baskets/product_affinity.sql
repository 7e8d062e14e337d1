WITH items AS (SELECT order_id, product_id, product_name, count(*) AS lines FROM ${named_sales} GROUP BY ALL)
SELECT a.product_id AS product1_id, a.product_name AS product1_name,
       b.product_id AS product2_id, b.product_name AS product2_name, sum(a.lines * b.lines)::BIGINT AS purchase_count
FROM items a JOIN items b USING (order_id)
WHERE a.product_id < b.product_id
GROUP BY ALL
ORDER BY purchase_count DESC, product1_id, product2_id
LIMIT 5
